SELECT 'A' AS sensor_type, 'process_1' AS process, msg_id, arrived_at, unit AS equipment_id,
       t.event_time AS sensor_time, status, value_temp AS "temp", value_vibration AS vibration
FROM sensor_a_raw
LEFT JOIN event_times t ON t.text = event_time_str
UNION ALL BY NAME
SELECT 'B' AS sensor_type, 'process_2' AS process, msg_id, arrived_at, line AS equipment_id,
       t.event_time AS sensor_time, status, pressure, current_value
FROM sensor_b_raw
LEFT JOIN event_times t ON t.text = ts_str
