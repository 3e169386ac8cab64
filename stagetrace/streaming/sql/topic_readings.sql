SELECT 'A' AS sensor_type, 'process_1' AS process, unit AS equipment_id, event_time AS sensor_time, status,
       value_temp AS "temp", value_vibration AS vibration
FROM decode_sensor_a
UNION ALL BY NAME
SELECT 'B' AS sensor_type, 'process_2' AS process, line AS equipment_id, event_time AS sensor_time, status,
       pressure, current_value
FROM decode_sensor_b
