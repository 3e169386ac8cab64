WITH running AS (
    SELECT equipment_id, measure, sensor_time::DATE AS reading_date, v FROM placed_values WHERE status = 'RUNNING'
), splits AS (
    SELECT equipment_id, measure, shift_date,
           count(*) FILTER (reading_date < shift_date) AS count_before,
           avg(v) FILTER (reading_date < shift_date) AS mean_before,
           count(*) FILTER (reading_date >= shift_date) AS count_after,
           avg(v) FILTER (reading_date >= shift_date) AS mean_after,
           (min(v) < max(v))::INT * count_before * count_after * (mean_before - mean_after) ** 2 AS strength
    FROM running
    JOIN (SELECT DISTINCT equipment_id, measure, reading_date AS shift_date FROM running) USING (equipment_id, measure)
    GROUP BY 1, 2, 3
    HAVING count_before > 0
), strongest AS (
    SELECT * FROM splits QUALIFY strength >= max(strength) OVER (PARTITION BY equipment_id, measure) * (1 - 1e-9)
)
SELECT * EXCLUDE (strength)
FROM strongest
QUALIFY shift_date = min(shift_date) OVER (PARTITION BY equipment_id, measure)
