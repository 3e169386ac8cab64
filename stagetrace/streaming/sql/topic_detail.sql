-- with time_texts = topic_time_texts
-- with plant_events = decode_process_events
-- with readings = topic_readings
SELECT * FROM product_sensor_detail
