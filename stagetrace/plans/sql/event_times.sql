-- Every readable time text with the time that it stands for.
SELECT text, TRY_CAST(left(text, 23) AS TIMESTAMP) AS event_time
FROM time_texts
WHERE regexp_full_match(left(text, 23), '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?')
  AND NOT starts_with(text, '0000')
