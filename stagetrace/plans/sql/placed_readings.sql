SELECT * FROM readings WHERE equipment_id IS NOT NULL AND sensor_time IS NOT NULL
