-- with time_texts = topic_time_texts
SELECT partition_no, msg_offset,
       fields['serial_no'] ->> '$' AS serial_no,
       fields['process'] ->> '$' AS process,
       fields['event_type'] ->> '$' AS event_type,
       fields['event_time_str'] ->> '$' AS event_time_str,
       fields['equipment_id'] ->> '$' AS equipment_id,
       fields['reason'] ->> '$' AS reason,
       t.event_time
FROM checked_messages
LEFT JOIN event_times t ON t.text = (fields['event_time_str'] ->> '$')
WHERE topic = 'process-events' AND problem IS NULL
