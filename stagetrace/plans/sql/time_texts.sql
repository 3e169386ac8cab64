SELECT event_time_str AS text FROM process_events_raw
UNION SELECT event_time_str FROM sensor_a_raw
UNION SELECT ts_str FROM sensor_b_raw
