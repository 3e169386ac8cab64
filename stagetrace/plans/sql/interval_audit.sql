WITH counted AS (
    SELECT serial_no, process, equipment_id,
           min(event_time) FILTER (event_type = 'start') AS process_start,
           max(event_time) FILTER (event_type = 'end') AS process_end,
           count(*) FILTER (event_type = 'start') AS start_events,
           count(*) FILTER (event_type = 'end') AS end_events
    FROM plant_events
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN serial_no IS NULL OR process IS NULL OR equipment_id IS NULL THEN 'null_key'
           WHEN process NOT IN ('process_1', 'process_2') THEN 'unknown_stage'
           WHEN process_start IS NULL THEN 'no_start'
           WHEN process_end IS NULL THEN 'no_end'
           WHEN process_end < process_start THEN 'inverted'
           WHEN process_end > process_start + INTERVAL 1 HOUR THEN 'stretched'
           WHEN greatest(start_events, end_events) > 1 THEN 'repeated'
       END AS problem
FROM counted
WHERE problem IS NOT NULL
