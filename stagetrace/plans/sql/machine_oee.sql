WITH windows AS (
    SELECT * FROM shift_calendar WHERE equipment_id IS NOT NULL AND planned_start < planned_end
), instants AS (
    SELECT equipment_id, unnest([planned_start, planned_end]) AS since FROM windows
    UNION SELECT equipment_id, unnest([pass_start, pass_end]) FROM stage_passes WHERE pass_end IS NOT NULL
), slices AS (
    SELECT *, epoch_ms(lead(since) OVER (PARTITION BY equipment_id ORDER BY since)) - epoch_ms(since) AS ms,
           EXISTS (FROM stage_passes p WHERE p.equipment_id = i.equipment_id AND pass_start <= since AND since < pass_end) AS busy
    FROM instants i
), planned AS (
    SELECT DISTINCT shift_start, s.*
    FROM windows w JOIN slices s ON s.equipment_id = w.equipment_id AND planned_start <= since AND since < planned_end
), made AS (
    SELECT p.equipment_id, shift_start, first(is_defective ORDER BY inspected_at, inspection_id) AS defective
    FROM windows w
    JOIN stage_passes p ON p.equipment_id = w.equipment_id AND planned_start <= pass_end AND pass_end < planned_end
    LEFT JOIN quality_inspections q
      ON q.serial_no = p.serial_no AND q.equipment_id = p.equipment_id AND is_defective IS NOT NULL AND inspected_at >= pass_end
    WHERE process = 'process_1'
    GROUP BY p.equipment_id, shift_start, p.serial_no, pass_no
), shifts AS (
    SELECT equipment_id, shift_start, sum(ms)::BIGINT AS planned_ms, sum(if(busy, ms, 0))::BIGINT AS run_ms,
           count(is_product) AS products, count(defective) AS inspected, count(*) FILTER (NOT defective) AS passed,
           min(ideal_cycle_ms) FILTER (ideal_cycle_ms > 0) AS ideal_cycle_ms
    FROM (FROM windows UNION ALL BY NAME FROM planned UNION ALL BY NAME SELECT *, true AS is_product FROM made)
    GROUP BY 1, 2
)
SELECT *, run_ms / planned_ms AS availability, products * ideal_cycle_ms / nullif(run_ms, 0) AS performance,
       passed / nullif(inspected, 0) AS quality, if(products = 0, 0, availability * performance * quality) AS oee
FROM shifts
