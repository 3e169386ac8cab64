-- with time_texts = topic_time_texts
-- with plant_events = decode_process_events
-- with readings = topic_readings
SELECT *,
       (SELECT count(*) FROM product_summary) AS total_products,
       (SELECT count(*) FROM product_summary s WHERE s.has_disturbance) AS disturbed_products,
       (SELECT count(*) FROM product_summary s WHERE NOT s.has_disturbance) AS undisturbed_products
FROM recent_products
