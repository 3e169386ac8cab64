SELECT feature,
       count(*) FILTER (NOT defective) AS good_products, count(*) FILTER (defective) AS defective_products,
       avg(v) FILTER (NOT defective) AS good_mean, avg(v) FILTER (defective) AS defective_mean,
       CASE WHEN count(DISTINCT v) > 1 AND count(DISTINCT defective) > 1 THEN corr(v, defective::INT) END AS correlation
FROM (
    SELECT unnest(['avg_temp_a', 'max_temp_a', 'avg_vibration_a', 'avg_pressure_b', 'max_pressure_b', 'avg_current_b'])
) AS features (feature)
LEFT JOIN judged_features USING (feature)
GROUP BY feature
