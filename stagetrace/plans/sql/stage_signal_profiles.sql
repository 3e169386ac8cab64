SELECT r.serial_no, r.process, r.equipment_id, m.measure,
       count(*) AS value_count, min(v) AS min_value, max(v) AS max_value, median(v) AS median_value,
       stddev_samp(v) AS spread,
       first(v ORDER BY r.sensor_time, r.msg_id) AS opening_value,
       last(v ORDER BY r.sensor_time, r.msg_id) AS closing_value
FROM attributed_readings r
JOIN measure_values m ON m.process = r.process AND m.msg_id = r.msg_id
GROUP BY ALL
