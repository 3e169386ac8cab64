-- The product summary over what had arrived by each of the four quarterly commits.
WITH cutoffs (version, cutoff) AS (
    VALUES (1, TIMESTAMP '2025-05-01'), (2, TIMESTAMP '2025-08-01'),
           (3, TIMESTAMP '2025-11-01'), (4, TIMESTAMP 'infinity')
), bounds AS (
    SELECT version, cutoff, serial_no, process, equipment_id, count(reason) > 0 AS has_reason,
           min(event_time) FILTER (event_type = 'start') AS began, max(event_time) FILTER (event_type = 'end') AS ended
    FROM plant_events
    JOIN cutoffs ON arrived_at < cutoff
    GROUP BY ALL
    HAVING began IS NOT NULL AND ended IS NOT NULL
), stages AS (
    SELECT i.version, i.serial_no, i.process, i.equipment_id, began, ended,
           trunc((epoch_ms(ended) - epoch_ms(began)) / 1000)::BIGINT AS duration_sec,
           avg(coalesce("temp", pressure)) AS mean_1, max(coalesce("temp", pressure)) AS peak_1,
           avg(coalesce(vibration, current_value)) AS mean_2, count(sensor_time) AS n,
           bool_or(has_reason OR status <> 'RUNNING') AS disturbed
    FROM bounds i
    LEFT JOIN readings r
      ON r.process = i.process AND r.equipment_id = i.equipment_id
     AND sensor_time BETWEEN began AND ended AND arrived_at < cutoff
    GROUP BY ALL
)
SELECT a.version, a.serial_no, a.equipment_id,
       a.began AS process_1_start, a.ended AS process_1_end, a.duration_sec AS process_1_duration_sec,
       a.mean_1 AS avg_temp_a, a.peak_1 AS max_temp_a, a.mean_2 AS avg_vibration_a, a.n AS cnt_sensor_a,
       b.began AS process_2_start, b.ended AS process_2_end, b.duration_sec AS process_2_duration_sec,
       b.mean_1 AS avg_pressure_b, b.peak_1 AS max_pressure_b, b.mean_2 AS avg_current_b, b.n AS cnt_sensor_b,
       (a.disturbed OR b.disturbed) IS TRUE AS has_disturbance
FROM stages a
LEFT JOIN stages b
  ON b.process = 'process_2' AND b.version = a.version AND b.serial_no = a.serial_no AND b.equipment_id = a.equipment_id
WHERE a.process = 'process_1'
