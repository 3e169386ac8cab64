SELECT DISTINCT serial_no, process, equipment_id, lower(trim(reason, ' ')) AS reason_label
FROM plant_events
WHERE reason IS NOT NULL
