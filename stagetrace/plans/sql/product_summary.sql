SELECT a.serial_no, a.equipment_id,
       a.process_start AS process_1_start, a.process_end AS process_1_end, a.duration_sec AS process_1_duration_sec,
       a.avg_temp AS avg_temp_a, a.max_temp AS max_temp_a, a.avg_vibration AS avg_vibration_a,
       a.reading_count AS cnt_sensor_a,
       b.process_start AS process_2_start, b.process_end AS process_2_end, b.duration_sec AS process_2_duration_sec,
       b.avg_pressure AS avg_pressure_b, b.max_pressure AS max_pressure_b, b.avg_current AS avg_current_b,
       b.reading_count AS cnt_sensor_b,
       (a.has_reason OR a.has_non_running_status OR b.has_reason OR b.has_non_running_status) IS TRUE AS has_disturbance
FROM stage_summaries a
LEFT JOIN stage_summaries b ON b.process = 'process_2' AND b.serial_no = a.serial_no AND b.equipment_id = a.equipment_id
WHERE a.process = 'process_1'
