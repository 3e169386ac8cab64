WITH labelled AS (
    SELECT *,
           (SELECT min(reason_label) FROM stage_reasons r
            WHERE r.serial_no IS NOT DISTINCT FROM s.serial_no AND r.process = s.process
              AND r.equipment_id IS NOT DISTINCT FROM s.equipment_id) AS reason_label
    FROM stage_summaries s
)
SELECT process, reason_label, count(*) AS stages,
       count(*) FILTER (has_non_running_status) AS confirmed_stages,
       count(*) FILTER (reading_count = 0) AS silent_stages,
       avg(avg_temp) AS avg_temp, avg(avg_vibration) AS avg_vibration,
       avg(avg_pressure) AS avg_pressure, avg(avg_current) AS avg_current
FROM labelled
GROUP BY ALL
