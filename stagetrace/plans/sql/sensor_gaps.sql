SELECT sensor_type, equipment_id,
       lag(sensor_time) OVER (PARTITION BY sensor_type, equipment_id ORDER BY sensor_time) AS gap_start,
       sensor_time AS gap_end,
       epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
FROM placed_readings
QUALIFY gap_ms > 5000
