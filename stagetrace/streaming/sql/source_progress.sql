-- with time_texts = topic_time_texts
WITH times AS (
    SELECT 'sensor-a' AS topic, count(*) AS messages, count(event_time) AS timed, max(event_time) AS newest FROM decode_sensor_a
    UNION ALL SELECT 'sensor-b', count(*), count(event_time), max(event_time) FROM decode_sensor_b
    UNION ALL SELECT 'process-events', count(*), count(event_time), max(event_time) FROM decode_process_events
)
SELECT topic, messages, messages - timed AS untimed_messages, newest AS max_event_time,
       newest - INTERVAL 1 SECOND AS watermark,
       if(count(newest) OVER () = 3, min(newest) OVER (), NULL) - INTERVAL 1 SECOND AS job_watermark,
       epoch_ms(watermark) - epoch_ms(job_watermark) AS lead_ms
FROM times
