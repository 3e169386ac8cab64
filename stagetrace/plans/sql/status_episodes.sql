WITH flagged AS (
    SELECT *,
           (status = lag(status) OVER series
            AND sensor_time <= lag(sensor_time) OVER series + INTERVAL 5 SECOND) IS NOT TRUE AS opens
    FROM placed_readings
    WHERE status IS NOT NULL
    WINDOW series AS (PARTITION BY sensor_type, equipment_id ORDER BY sensor_time, msg_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY sensor_type, equipment_id ORDER BY sensor_time, msg_id) AS opened
    FROM flagged
)
SELECT sensor_type, equipment_id, opened::BIGINT AS episode_no, status,
       min(sensor_time) AS episode_start, max(sensor_time) AS episode_end, count(*) AS readings
FROM numbered
GROUP BY ALL
