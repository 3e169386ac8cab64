WITH marks AS (
    SELECT DISTINCT serial_no, process, equipment_id, event_time, event_type
    FROM plant_events
    WHERE process IN ('process_1', 'process_2') AND event_type IN ('start', 'end') AND event_time IS NOT NULL
), openers AS (
    SELECT *, event_type = 'start' AND lag(event_type, 1, 'end') OVER stage = 'end' AS opens
    FROM marks
    WINDOW stage AS (PARTITION BY serial_no, process, equipment_id ORDER BY event_time, event_type DESC)
), numbered AS (
    SELECT *, sum(opens::INT) OVER stage::INT AS pass_no
    FROM openers
    WINDOW stage AS (PARTITION BY serial_no, process, equipment_id ORDER BY event_time, event_type DESC)
)
SELECT serial_no, process, equipment_id, pass_no,
       min(event_time) FILTER (event_type = 'start') AS pass_start,
       max(event_time) FILTER (event_type = 'end') AS pass_end,
       epoch_ms(pass_end) - epoch_ms(pass_start) AS duration_ms
FROM numbered
WHERE pass_no > 0
GROUP BY 1, 2, 3, 4
