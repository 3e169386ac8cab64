WITH published AS (
    SELECT serial_no, equipment_id, min(event_time) FILTER (event_type = 'start') AS published_start
    FROM plant_events
    WHERE process = 'process_1' AND arrived_at < '2025-07-01'
    GROUP BY ALL
    HAVING published_start IS NOT NULL AND count(event_time) FILTER (event_type = 'end') > 0
), touched AS (
    SELECT *,
           (SELECT count(*) FROM plant_events e
            WHERE e.arrived_at >= '2025-07-01' AND e.process IN ('process_1', 'process_2')
              AND e.serial_no IS NOT DISTINCT FROM p.serial_no
              AND e.equipment_id IS NOT DISTINCT FROM p.equipment_id) AS new_events,
           (SELECT count(*) FROM attributed_readings r
            WHERE r.arrived_at >= '2025-07-01'
              AND r.serial_no IS NOT DISTINCT FROM p.serial_no AND r.equipment_id = p.equipment_id) AS new_readings
    FROM published p
)
SELECT * FROM touched WHERE new_events + new_readings > 0
