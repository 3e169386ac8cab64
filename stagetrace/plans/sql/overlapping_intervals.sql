SELECT a.process, a.equipment_id, a.serial_no AS serial_a, b.serial_no AS serial_b,
       greatest(a.process_start, b.process_start) AS overlap_start,
       least(a.process_end, b.process_end) AS overlap_end,
       epoch_ms(overlap_end) - epoch_ms(overlap_start) AS overlap_ms
FROM completed_stages a
JOIN completed_stages b ON a.process = b.process AND a.equipment_id = b.equipment_id
WHERE (a.serial_no < b.serial_no OR (a.serial_no IS NULL AND b.serial_no IS NOT NULL))
  AND overlap_start <= overlap_end
