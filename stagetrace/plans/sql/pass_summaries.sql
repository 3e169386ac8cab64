WITH ended AS (
    SELECT *, EXISTS (
        FROM plant_events e
        WHERE e.serial_no IS NOT DISTINCT FROM p.serial_no AND e.equipment_id IS NOT DISTINCT FROM p.equipment_id
          AND e.process = p.process AND e.event_time BETWEEN pass_start AND pass_end AND e.reason IS NOT NULL) AS has_reason
    FROM stage_passes p
    WHERE pass_end IS NOT NULL
)
SELECT p.* EXCLUDE (has_reason), count(r.sensor_time) AS reading_count,
       avg(r."temp") AS avg_temp, max(r."temp") AS max_temp, avg(r.vibration) AS avg_vibration,
       avg(r.pressure) AS avg_pressure, max(r.pressure) AS max_pressure, avg(r.current_value) AS avg_current,
       count(*) FILTER (r.status <> 'RUNNING') > 0 AS has_non_running_status, has_reason
FROM ended p
LEFT JOIN readings r
  ON r.process = p.process AND r.equipment_id = p.equipment_id AND r.sensor_time BETWEEN pass_start AND pass_end
GROUP BY ALL
