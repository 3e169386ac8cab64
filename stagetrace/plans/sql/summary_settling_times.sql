WITH products AS (
    SELECT *, greatest(process_1_end, process_2_end) AS finished_at FROM product_summary
), messages AS (
    SELECT p.serial_no, p.equipment_id, finished_at, arrived_at, true AS is_event,
           if(process = 'process_1' AND event_time IS NOT NULL, event_type, NULL) AS bound
    FROM products p
    JOIN plant_events e ON e.serial_no IS NOT DISTINCT FROM p.serial_no AND e.equipment_id IS NOT DISTINCT FROM p.equipment_id
    WHERE process IN ('process_1', 'process_2')
    UNION ALL
    SELECT p.serial_no, p.equipment_id, finished_at, arrived_at, false, NULL
    FROM products p
    JOIN attributed_readings r ON r.serial_no IS NOT DISTINCT FROM p.serial_no AND r.equipment_id = p.equipment_id
    WHERE process = 'process_1' OR process_2_end IS NOT NULL
)
SELECT serial_no, equipment_id, finished_at,
       greatest(min(arrived_at) FILTER (bound = 'start'), min(arrived_at) FILTER (bound = 'end')) AS visible_at,
       max(arrived_at) AS settled_at,
       (epoch_us(settled_at) - epoch_us(finished_at)) // 1000 AS settling_ms,
       count(*) FILTER (is_event AND arrived_at > finished_at + INTERVAL 10 SECOND) AS late_events,
       count(*) FILTER (NOT is_event AND arrived_at > finished_at + INTERVAL 10 SECOND) AS late_readings
FROM messages
GROUP BY 1, 2, 3
