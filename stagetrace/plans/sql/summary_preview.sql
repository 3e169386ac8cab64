SELECT * FROM product_summary ORDER BY serial_no NULLS FIRST, equipment_id NULLS FIRST LIMIT 20
