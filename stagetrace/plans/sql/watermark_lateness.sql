WITH arrivals AS (
    SELECT 'process_events_raw' AS source_table, arrived_at, msg_id, epoch_ms(event_time) AS ms FROM plant_events
    UNION ALL
    SELECT 'sensor_' || lower(sensor_type) || '_raw', arrived_at, msg_id, epoch_ms(sensor_time) FROM readings
), marked AS (
    SELECT *,
           max(ms) OVER (
               PARTITION BY source_table ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - 1000 AS watermark
    FROM arrivals
    WHERE ms IS NOT NULL
)
SELECT source_table, arrived_at::DATE AS arrival_date, count(*) AS messages,
       count(*) FILTER (ms <= watermark) AS late_messages,
       max(watermark - ms) FILTER (ms <= watermark) AS max_behind_ms
FROM marked
GROUP BY ALL
