WITH verdicts AS (
    SELECT serial_no, equipment_id, list(is_defective ORDER BY inspected_at NULLS FIRST, inspection_id) AS found
    FROM quality_inspections
    WHERE is_defective IS NOT NULL
    GROUP BY ALL
)
SELECT equipment_id, has_disturbance, count(*) AS products, count(found) AS inspected,
       count(*) FILTER (NOT found[1]) AS first_passed, count(*) FILTER (NOT found[-1]) AS finally_passed,
       first_passed / nullif(inspected, 0) AS first_pass_yield
FROM product_summary
LEFT JOIN verdicts USING (serial_no, equipment_id)
GROUP BY 1, 2
