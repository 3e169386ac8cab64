WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY equipment_id, measure ORDER BY sensor_time, msg_id) AS in_series,
           row_number() OVER (PARTITION BY equipment_id, measure, v ORDER BY sensor_time, msg_id) AS in_value
    FROM placed_values
)
SELECT equipment_id, measure, arg_min(msg_id, in_series) AS first_msg_id,
       min(sensor_time) AS first_time, max(sensor_time) AS last_time, v AS stuck_value, count(*) AS readings
FROM numbered
GROUP BY equipment_id, measure, v, in_series - in_value
HAVING count(*) >= 10
