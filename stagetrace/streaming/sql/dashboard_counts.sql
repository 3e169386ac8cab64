SELECT equipment_id, has_disturbance, count(*) AS products, count(process_2_start) AS finished_products
FROM product_summary
GROUP BY ALL
