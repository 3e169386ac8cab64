WITH flagged AS (
    SELECT *, sensor_time > lag(sensor_time) OVER machine + INTERVAL 60 SECOND AS opens
    FROM placed_readings
    WINDOW machine AS (PARTITION BY equipment_id ORDER BY sensor_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY equipment_id ORDER BY sensor_time) AS run_no FROM flagged
)
SELECT equipment_id, min(sensor_time) AS run_start, max(sensor_time) AS run_end, count(*) AS readings,
       count(*) FILTER (status = 'IDLE') AS idle_readings
FROM numbered
GROUP BY equipment_id, run_no
