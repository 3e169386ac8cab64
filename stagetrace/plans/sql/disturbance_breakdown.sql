SELECT has_disturbance, count(*) AS products FROM product_summary GROUP BY ALL
