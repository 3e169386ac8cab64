SELECT * EXCLUDE (has_reason_flag),
       CASE
           WHEN process_end > process_start + INTERVAL 30 SECOND THEN 'ended_late'
           WHEN process_end IS NULL
                AND (SELECT max(event_time) FROM plant_events) > process_start + INTERVAL 30 SECOND THEN 'still_open'
       END AS state
FROM process_intervals
WHERE process IN ('process_1', 'process_2')
  AND coalesce(process_end, (SELECT max(event_time) FROM plant_events)) > process_start + INTERVAL 30 SECOND
