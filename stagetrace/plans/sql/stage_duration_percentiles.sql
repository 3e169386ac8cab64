WITH sorted AS (
    SELECT equipment_id, process, count(*) AS n, list(length_ms ORDER BY length_ms) AS lengths
    FROM completed_stages
    WHERE length_ms >= 0
    GROUP BY ALL
)
SELECT equipment_id, process, n AS intervals,
       lengths[ceil(50 * n / 100)::BIGINT] AS p50_ms,
       lengths[ceil(90 * n / 100)::BIGINT] AS p90_ms,
       lengths[ceil(99 * n / 100)::BIGINT] AS p99_ms,
       lengths[n] AS max_ms
FROM sorted
