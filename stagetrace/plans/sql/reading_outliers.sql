WITH centred AS (
    SELECT *, median(v) OVER (PARTITION BY equipment_id, measure, status) AS group_median
    FROM measure_values
    WHERE equipment_id IS NOT NULL
)
SELECT measure, msg_id, equipment_id, status, sensor_time, v AS reading_value, group_median,
       median(abs(v - group_median)) OVER (PARTITION BY equipment_id, measure, status) AS group_mad
FROM centred
QUALIFY group_mad > 0 AND abs(v - group_median) > 5.1891 * group_mad
