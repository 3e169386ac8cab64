SELECT fields['event_time_str'] ->> '$' AS text FROM topic_fields
UNION SELECT fields['ts_str'] ->> '$' FROM topic_fields
