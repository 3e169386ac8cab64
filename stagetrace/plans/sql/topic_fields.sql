-- Each message with its top-level fields as JSON, of which the last of a name counts; null if it is no object.
SELECT *,
       CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT' THEN map_from_entries(
           list_filter(
               list_reverse(list_zip(json_keys(payload), json_extract(payload, '$.*'))),
               lambda field, i: list_position(list_reverse(json_keys(payload)), field[1]) = i
           )
       ) END AS fields
FROM topic_messages
