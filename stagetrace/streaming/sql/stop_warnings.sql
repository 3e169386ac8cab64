WITH windowed AS (
    SELECT *, "temp" > 33 OR vibration > 0.55 AS is_high,
           time_bucket(INTERVAL 10 SECOND, sensor_time) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM placed_readings
    WHERE sensor_type = 'A'
)
SELECT equipment_id, window_start, count(*) AS readings, count(*) FILTER (is_high) AS high_readings,
       min(sensor_time) FILTER (is_high) AS first_high_time
FROM windowed
GROUP BY ALL
HAVING high_readings >= 5
