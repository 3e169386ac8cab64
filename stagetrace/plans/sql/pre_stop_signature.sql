WITH stops AS (
    SELECT serial_no, process, equipment_id,
           unnest(CASE process WHEN 'process_1' THEN ['temp', 'vibration'] ELSE ['pressure', 'current'] END) AS measure,
           process_start
    FROM completed_stages
    WHERE has_reason_flag = 1 AND equipment_id IS NOT NULL
), paired AS (
    SELECT s.*, m.v,
           m.sensor_time >= s.process_start - INTERVAL 60 SECOND AND m.sensor_time < s.process_start AS is_prior
    FROM stops s
    LEFT JOIN placed_values m ON m.equipment_id = s.equipment_id AND m.measure = s.measure AND m.status = 'RUNNING'
)
SELECT serial_no, process, equipment_id, measure, process_start,
       count(v) FILTER (is_prior) AS prior_count, avg(v) FILTER (is_prior) AS prior_mean, avg(v) AS baseline_mean
FROM paired
GROUP BY ALL
