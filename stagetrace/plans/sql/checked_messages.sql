SELECT *,
       CASE
           WHEN topic NOT IN ('sensor-a', 'sensor-b', 'process-events') THEN 'unknown_topic'
           WHEN coalesce(payload, '') = '' THEN 'empty'
           WHEN fields IS NULL THEN 'not_an_object'
           WHEN list_has_any(['VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'], CASE topic
               WHEN 'sensor-a' THEN [json_type(fields['value_temp']), json_type(fields['value_vibration'])]
               WHEN 'sensor-b' THEN [json_type(fields['pressure']), json_type(fields['current'])]
           END) THEN 'bad_measure'
       END AS problem
FROM topic_fields
