SELECT row_number() OVER newest_first::INT AS row_no,
       serial_no, equipment_id, has_disturbance,
       process_1_duration_sec, process_2_duration_sec, cnt_sensor_a, cnt_sensor_b
FROM product_summary
WINDOW newest_first AS (ORDER BY process_1_start DESC, serial_no NULLS FIRST, equipment_id NULLS FIRST)
QUALIFY row_no <= 25
