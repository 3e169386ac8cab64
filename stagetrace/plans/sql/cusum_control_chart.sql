WITH steps AS (
    SELECT *, (v - avg(v) OVER series) / nullif(stddev_samp(v) OVER series, 0) - 0.5 AS step
    FROM placed_values
    WHERE process = 'process_1' AND status = 'RUNNING'
    WINDOW series AS (PARTITION BY equipment_id, measure)
    QUALIFY min(v) OVER series < max(v) OVER series
), walk AS (
    SELECT *, sum(step) OVER (PARTITION BY equipment_id, measure ORDER BY sensor_time, msg_id) AS height FROM steps
), scores AS (
    SELECT *, height - least(0, min(height) OVER so_far) AS score
    FROM walk
    WINDOW so_far AS (PARTITION BY equipment_id, measure ORDER BY sensor_time, msg_id)
)
SELECT equipment_id, measure, sensor_time::DATE AS reading_date,
       count(*) AS readings, max(score) AS peak_score, count(*) FILTER (score > 5) AS alarms
FROM scores
GROUP BY ALL
