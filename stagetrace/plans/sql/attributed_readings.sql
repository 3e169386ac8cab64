SELECT i.serial_no, i.process_start, i.process_end, r.*
FROM completed_stages i
JOIN readings r
  ON r.process = i.process AND r.equipment_id = i.equipment_id
 AND r.sensor_time BETWEEN i.process_start AND i.process_end
