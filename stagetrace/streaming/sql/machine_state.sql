WITH latest AS (
    SELECT * FROM placed_readings
    QUALIFY row_number() OVER (PARTITION BY sensor_type, equipment_id ORDER BY sensor_time DESC, msg_id DESC) = 1
)
SELECT equipment_id, a.sensor_time AS a_time, a."temp", a.vibration, a.status AS a_status,
       b.sensor_time AS b_time, b.pressure, b.current_value, b.status AS b_status
FROM (SELECT * FROM latest WHERE sensor_type = 'A') a
FULL JOIN (SELECT * FROM latest WHERE sensor_type = 'B') b USING (equipment_id)
