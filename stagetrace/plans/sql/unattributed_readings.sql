SELECT sensor_type, equipment_id,
       CASE
           WHEN equipment_id IS NULL THEN 'no_machine'
           WHEN sensor_time IS NULL THEN 'no_time'
           WHEN status = 'IDLE' THEN 'idle'
           ELSE 'no_product'
       END AS cause,
       count(*) AS readings, min(sensor_time) AS first_time, max(sensor_time) AS last_time
FROM readings
ANTI JOIN attributed_readings USING (sensor_type, msg_id)
GROUP BY ALL
