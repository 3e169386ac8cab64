WITH steps AS (
    SELECT equipment_id AS from_equipment_id, lead(equipment_id) OVER serial AS to_equipment_id,
           epoch_ms(lead(process_start) OVER serial) - epoch_ms(process_end) AS wait_ms
    FROM completed_stages
    WHERE length_ms >= 0 AND serial_no IS NOT NULL AND equipment_id IS NOT NULL
    WINDOW serial AS (PARTITION BY serial_no ORDER BY process_start, process, equipment_id)
    QUALIFY process = 'process_1' AND lead(process) OVER serial = 'process_2'
)
SELECT from_equipment_id, to_equipment_id, count(*) AS products,
       avg(wait_ms) AS avg_wait_ms, max(wait_ms) AS max_wait_ms,
       count(*) FILTER (wait_ms > 3600000) AS long_waits, count(*) FILTER (wait_ms < 0) AS negative_waits
FROM steps
WHERE from_equipment_id <> to_equipment_id
GROUP BY ALL
