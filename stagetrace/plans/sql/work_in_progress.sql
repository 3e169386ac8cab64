WITH stays AS (
    SELECT entered_at, left_at FROM finished_products WHERE total_ms > 0
), moves AS (
    SELECT unnest([entered_at, left_at]) AS instant FROM stays
), instants AS (
    SELECT instant FROM moves UNION SELECT date_trunc('hour', instant) FROM moves
), hours AS (
    SELECT date_trunc('hour', instant) AS hour_start,
           max((SELECT count(*) FROM stays WHERE entered_at <= instant AND instant < left_at)) AS peak_in_progress
    FROM instants
    GROUP BY 1
)
SELECT hour_start,
       (SELECT count(*) FROM stays WHERE date_trunc('hour', entered_at) = hour_start) AS entered,
       (SELECT count(*) FROM stays WHERE date_trunc('hour', left_at) = hour_start) AS finished,
       peak_in_progress,
       (SELECT count(*) FROM stays
        WHERE entered_at < hour_start + INTERVAL 1 HOUR
          AND left_at >= hour_start + INTERVAL 1 HOUR) AS in_progress_at_end
FROM hours
