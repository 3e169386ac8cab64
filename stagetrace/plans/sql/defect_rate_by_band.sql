WITH banded AS (
    SELECT *,
           1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY v) - 1) // count(*) OVER (PARTITION BY feature) AS band
    FROM judged_features
    WHERE feature IN ('max_temp_a', 'max_pressure_b')
)
SELECT feature, band::INT AS band, min(v) AS low_value, max(v) AS high_value, count(*) AS products,
       count(*) FILTER (defective) AS defective_products, avg(defective::INT) AS defect_rate
FROM banded
GROUP BY ALL
