WITH marked AS (
    SELECT *,
           (process_1_start, process_1_end, cnt_sensor_a, process_2_start, process_2_end, cnt_sensor_b, has_disturbance)
               ::VARCHAR AS facts
    FROM summary_versions
), compared AS (
    SELECT * EXCLUDE (facts), facts <> lag(facts) OVER product AS changed, facts <> lead(facts) OVER product AS changes
    FROM marked
    WINDOW product AS (PARTITION BY serial_no, equipment_id ORDER BY version)
)
SELECT version, 'insert' AS change_type, * EXCLUDE (version, changed, changes) FROM compared WHERE changed IS NULL
UNION ALL
SELECT version, 'update_after', * EXCLUDE (version, changed, changes) FROM compared WHERE changed
UNION ALL
SELECT version + 1, 'update_before', * EXCLUDE (version, changed, changes) FROM compared WHERE changes
