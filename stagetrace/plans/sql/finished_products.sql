SELECT a.serial_no, a.equipment_id, a.process_start AS entered_at, b.process_end AS left_at,
       a.length_ms AS stage_1_ms,
       epoch_ms(b.process_start) - epoch_ms(a.process_end) AS wait_ms,
       b.length_ms AS stage_2_ms,
       epoch_ms(b.process_end) - epoch_ms(a.process_start) AS total_ms
FROM completed_stages a
JOIN completed_stages b ON a.serial_no = b.serial_no AND a.equipment_id = b.equipment_id
WHERE a.process = 'process_1' AND b.process = 'process_2'
