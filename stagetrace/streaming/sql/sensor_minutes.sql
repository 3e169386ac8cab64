SELECT equipment_id, measure, date_trunc('minute', sensor_time) AS minute_start,
       count(*) AS value_count, avg(v) AS avg_value, min(v) AS min_value, max(v) AS max_value
FROM placed_values
GROUP BY ALL
