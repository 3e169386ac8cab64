WITH stages AS (
    SELECT *,
           median(length_ms::DOUBLE) FILTER (has_reason_flag = 0)
               OVER (PARTITION BY equipment_id, process) AS normal_ms,
           row_number() OVER (PARTITION BY equipment_id, process ORDER BY process_start, serial_no NULLS FIRST) AS place
    FROM completed_stages
    WHERE equipment_id IS NOT NULL AND length_ms >= 0
), streaks AS (
    SELECT *,
           place - max(place * has_reason_flag) OVER (PARTITION BY equipment_id, process ORDER BY place) AS since_stop
    FROM stages
)
SELECT equipment_id, process, count(*) AS stages, count(*) FILTER (has_reason_flag = 1) AS stops,
       max(since_stop) AS longest_clean_streak, normal_ms,
       sum(has_reason_flag * (greatest(length_ms, normal_ms) - normal_ms)) AS lost_ms
FROM streaks
GROUP BY ALL
