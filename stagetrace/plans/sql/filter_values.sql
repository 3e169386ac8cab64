SELECT 'equipment_id' AS column_name, equipment_id AS filter_value FROM product_summary
UNION SELECT 'has_disturbance', has_disturbance::VARCHAR FROM product_summary
UNION SELECT 'process_1_duration_sec', process_1_duration_sec::VARCHAR FROM product_summary
UNION SELECT 'process_2_duration_sec', process_2_duration_sec::VARCHAR FROM product_summary
UNION SELECT 'cnt_sensor_a', cnt_sensor_a::VARCHAR FROM product_summary
UNION SELECT 'cnt_sensor_b', cnt_sensor_b::VARCHAR FROM product_summary
