-- One row per product with a verdict and non-null sensor feature.
WITH judged AS (
    SELECT s.*, bool_or(q.is_defective) AS defective
    FROM product_summary s
    JOIN quality_inspections q ON q.serial_no = s.serial_no AND q.equipment_id = s.equipment_id
    WHERE q.is_defective IS NOT NULL
    GROUP BY ALL
)
SELECT feature, v, defective
FROM judged
UNPIVOT (v FOR feature IN (avg_temp_a, max_temp_a, avg_vibration_a, avg_pressure_b, max_pressure_b, avg_current_b))
