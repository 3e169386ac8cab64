SELECT equipment_id, process, sensor_status, count(*) AS readings, count(DISTINCT serial_no) AS products
FROM product_sensor_detail d
WHERE EXISTS (
    SELECT 1 FROM product_summary s
    WHERE s.serial_no = d.serial_no AND s.equipment_id = d.equipment_id AND s.has_disturbance
)
GROUP BY ALL
