SELECT serial_no, process, equipment_id,
       min(event_time) FILTER (event_type = 'start') AS process_start,
       max(event_time) FILTER (event_type = 'end') AS process_end,
       (count(reason) > 0)::INT AS has_reason_flag
FROM plant_events
GROUP BY ALL
