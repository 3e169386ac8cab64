-- with time_texts = topic_time_texts
SELECT partition_no, msg_offset,
       fields['sensor_code'] ->> '$' AS sensor_code,
       fields['ts_str'] ->> '$' AS ts_str,
       TRY_CAST(fields['pressure'] ->> '$' AS DOUBLE) AS pressure,
       TRY_CAST(fields['current'] ->> '$' AS DOUBLE) AS current_value,
       fields['line'] ->> '$' AS line,
       fields['status'] ->> '$' AS status,
       t.event_time
FROM checked_messages
LEFT JOIN event_times t ON t.text = (fields['ts_str'] ->> '$')
WHERE topic = 'sensor-b' AND problem IS NULL
