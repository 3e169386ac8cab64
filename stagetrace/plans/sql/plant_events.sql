SELECT e.*, t.event_time
FROM process_events_raw e
LEFT JOIN event_times t ON t.text = e.event_time_str
