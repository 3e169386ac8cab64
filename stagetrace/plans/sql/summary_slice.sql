SELECT date_trunc('week', process_1_start)::DATE AS week_start, equipment_id, has_disturbance, count(*) AS products
FROM product_summary
WHERE process_1_start >= '2025-03-01' AND process_1_start < '2025-11-01' AND cnt_sensor_b >= 1
GROUP BY ALL
