SELECT a.msg_id, a.equipment_id, a.sensor_time, a."temp", a.vibration,
       b.sensor_time AS b_time, b.pressure, b.current_value
FROM (SELECT * FROM placed_readings WHERE sensor_type = 'A') a
LEFT JOIN (SELECT * FROM placed_readings WHERE sensor_type = 'B') b
  ON b.equipment_id = a.equipment_id AND b.sensor_time BETWEEN a.sensor_time - INTERVAL 5 SECOND AND a.sensor_time
QUALIFY row_number() OVER (PARTITION BY a.msg_id ORDER BY b.sensor_time DESC, b.msg_id DESC) = 1
