SELECT equipment_id, date_trunc('hour', process_1_start) AS hour_start,
       count(*) AS products,
       count(process_2_start) AS finished_products,
       count(*) FILTER (has_disturbance) AS disturbed_products,
       avg(has_disturbance::INT) AS disturbance_rate,
       avg(process_1_duration_sec) AS avg_stage_1_sec, avg(process_2_duration_sec) AS avg_stage_2_sec,
       avg(avg_temp_a) AS avg_temp, avg(avg_pressure_b) AS avg_pressure, max(max_temp_a) AS max_temp
FROM product_summary
GROUP BY ALL
