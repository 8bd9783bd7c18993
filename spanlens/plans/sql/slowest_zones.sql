SELECT platform, name,
       (row_number() OVER (PARTITION BY platform, name ORDER BY tsc DESC, capture_id, start_tsc, thread_id NULLS LAST)
       )::INTEGER AS position,
       capture_id, thread_id, start_tsc, tsc AS duration_tsc
FROM (SELECT DISTINCT platform, name, capture_id, thread_id, start_tsc, tsc FROM measured_zones)
QUALIFY position <= 5
