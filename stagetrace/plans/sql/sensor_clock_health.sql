SELECT sensor_type, equipment_id, count(*) AS readings,
       count(*) - count(sensor_time) AS unreadable,
       count(*) FILTER (sensor_time > arrived_at) AS from_future,
       count(*) FILTER (
           sensor_time < arrived_at - INTERVAL 1 MINUTE AND sensor_time >= arrived_at - INTERVAL 365 DAY
       ) AS late,
       count(*) FILTER (sensor_time < arrived_at - INTERVAL 365 DAY) AS after_reset,
       avg(epoch_ms(arrived_at) - epoch_ms(sensor_time)) FILTER (
           sensor_time BETWEEN arrived_at - INTERVAL 1 MINUTE AND arrived_at
       ) AS usual_delay_ms
FROM readings
GROUP BY ALL
