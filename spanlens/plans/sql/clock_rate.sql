SELECT capture_id, clocks_per_second
FROM (SELECT capture_id FROM clock_ticks UNION SELECT capture_id FROM session_info) LEFT JOIN rates USING (capture_id)
