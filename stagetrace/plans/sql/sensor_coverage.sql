WITH stages AS (
    SELECT *, epoch_ms(process_end) - epoch_ms(process_start) AS length_ms,
           CASE process WHEN 'process_1' THEN 800 ELSE 1200 END AS period_ms
    FROM stage_summaries
    WHERE equipment_id IS NOT NULL AND length_ms >= 0
)
SELECT equipment_id, process, process_start::DATE AS start_date,
       count(*) AS intervals,
       count(*) FILTER (reading_count = 0) AS empty_intervals,
       count(*) FILTER (reading_count * 2 * period_ms < length_ms) AS short_intervals,
       sum(reading_count)::BIGINT AS received,
       sum(length_ms) / max(period_ms) AS expected,
       received / nullif(expected, 0) AS coverage
FROM stages
GROUP BY 1, 2, 3
