WITH spellings AS (
    SELECT equipment_id, count(*) - count(sensor_type) AS events, count(sensor_type) AS readings
    FROM (SELECT equipment_id FROM plant_events UNION ALL BY NAME SELECT equipment_id, sensor_type FROM readings)
    GROUP BY ALL
)
SELECT equipment_id,
       first_value(equipment_id) OVER (
           PARTITION BY lower(trim(equipment_id, ' ')) ORDER BY events + readings DESC, equipment_id
       ) AS usual_name,
       events, readings
FROM spellings
QUALIFY equipment_id <> usual_name
