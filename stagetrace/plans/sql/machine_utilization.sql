WITH changes AS (
    SELECT equipment_id, unnest([pass_start, pass_end]) AS instant, unnest([1, -1]) AS change
    FROM stage_passes
    WHERE equipment_id IS NOT NULL AND pass_end IS NOT NULL
), periods AS (
    SELECT equipment_id, instant AS since, lead(instant) OVER machine AS till, sum(sum(change)) OVER machine AS passes
    FROM changes
    GROUP BY equipment_id, instant
    WINDOW machine AS (PARTITION BY equipment_id ORDER BY instant)
), days AS (
    SELECT *, unnest(range(since::DATE::TIMESTAMP, till, INTERVAL 1 DAY)) AS day_start FROM periods WHERE passes > 0
)
SELECT equipment_id, day_start::DATE AS work_date,
       sum(epoch_ms(least(till, day_start + INTERVAL 1 DAY)) - epoch_ms(greatest(since, day_start)))::BIGINT AS busy_ms,
       busy_ms / 86400000 AS utilization
FROM days
GROUP BY 1, 2
