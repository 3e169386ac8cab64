SELECT i.serial_no, i.process, i.equipment_id, i.process_start, i.process_end,
       trunc(i.length_ms / 1000)::BIGINT AS duration_sec,
       count(r.sensor_time) AS reading_count,
       avg(r."temp") AS avg_temp, max(r."temp") AS max_temp, avg(r.vibration) AS avg_vibration,
       avg(r.pressure) AS avg_pressure, max(r.pressure) AS max_pressure, avg(r.current_value) AS avg_current,
       count(*) FILTER (r.status <> 'RUNNING') > 0 AS has_non_running_status,
       i.has_reason_flag = 1 AS has_reason
FROM completed_stages i
LEFT JOIN attributed_readings r
  ON r.serial_no IS NOT DISTINCT FROM i.serial_no AND r.process = i.process AND r.equipment_id = i.equipment_id
GROUP BY ALL
