SELECT *
FROM (
    SELECT process, msg_id, equipment_id, sensor_time, status,
           unnest(['temp', 'vibration', 'pressure', 'current']) AS measure,
           unnest(["temp", vibration, pressure, current_value]) AS v
    FROM readings
)
WHERE v IS NOT NULL
