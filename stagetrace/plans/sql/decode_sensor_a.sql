-- with time_texts = topic_time_texts
SELECT partition_no, msg_offset,
       fields['sensor_id'] ->> '$' AS sensor_id,
       fields['event_time_str'] ->> '$' AS event_time_str,
       TRY_CAST(fields['value_temp'] ->> '$' AS DOUBLE) AS value_temp,
       TRY_CAST(fields['value_vibration'] ->> '$' AS DOUBLE) AS value_vibration,
       fields['unit'] ->> '$' AS unit,
       fields['status'] ->> '$' AS status,
       t.event_time
FROM checked_messages
LEFT JOIN event_times t ON t.text = (fields['event_time_str'] ->> '$')
WHERE topic = 'sensor-a' AND problem IS NULL
