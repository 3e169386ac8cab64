SELECT *, epoch_ms(process_end) - epoch_ms(process_start) AS length_ms
FROM process_intervals
WHERE process IN ('process_1', 'process_2') AND length_ms IS NOT NULL
