WITH seen AS (
    SELECT serial_no, equipment_id, count(*) AS event_count, count(*) FILTER (process = 'process_1') AS stage_1_events
    FROM plant_events
    GROUP BY ALL
)
SELECT serial_no, equipment_id,
       CASE
           WHEN stage_1_events > 0 THEN 'stage_1_incomplete'
           WHEN serial_no IN (SELECT serial_no FROM product_summary) THEN 'stage_1_elsewhere'
           ELSE 'no_stage_1'
       END AS cause,
       event_count,
       (SELECT count(*) FROM product_sensor_detail d
        WHERE d.serial_no IS NOT DISTINCT FROM seen.serial_no AND d.equipment_id = seen.equipment_id) AS detail_rows
FROM seen
ANTI JOIN product_summary s
  ON s.serial_no IS NOT DISTINCT FROM seen.serial_no AND s.equipment_id IS NOT DISTINCT FROM seen.equipment_id
