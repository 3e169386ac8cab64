SELECT serial_no, equipment_id, process_1_start,
       avg(avg_temp_a) OVER (machine ROWS 9 PRECEDING) AS recent_temp,
       avg(avg_vibration_a) OVER (machine ROWS 9 PRECEDING) AS recent_vibration,
       avg(avg_temp_a) OVER (machine ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS history_temp,
       avg(avg_vibration_a) OVER (machine ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS history_vibration
FROM product_summary
WHERE equipment_id IS NOT NULL
WINDOW machine AS (PARTITION BY equipment_id ORDER BY process_1_start, serial_no NULLS FIRST)
