WITH first_copies AS (
    SELECT 'process_1' AS process, min(msg_id) AS msg_id, true AS is_original
    FROM sensor_a_raw
    GROUP BY sensor_id, event_time_str, value_temp, value_vibration, unit, status
    UNION ALL
    SELECT 'process_2', min(msg_id), true
    FROM sensor_b_raw
    GROUP BY sensor_code, ts_str, pressure, current_value, line, status
), measured AS (
    SELECT *,
           unnest(CASE process WHEN 'process_1' THEN ['temp', 'vibration'] ELSE ['pressure', 'current'] END) AS measure,
           unnest(CASE process WHEN 'process_1' THEN ["temp", vibration] ELSE [pressure, current_value] END) AS v
    FROM attributed_readings
    LEFT JOIN first_copies USING (process, msg_id)
)
SELECT serial_no, process, equipment_id, count(is_original) AS originals, count(*) - count(is_original) AS resends,
       measure, avg(v) AS reported_mean, avg(v) FILTER (is_original) AS true_mean
FROM measured
GROUP BY ALL
HAVING resends > 0
