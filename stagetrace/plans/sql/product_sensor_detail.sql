SELECT serial_no, process, sensor_type, equipment_id, process_start, process_end, sensor_time,
       "temp", vibration, pressure, current_value, status AS sensor_status
FROM attributed_readings
