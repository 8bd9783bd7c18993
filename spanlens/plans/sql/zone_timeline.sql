SELECT z.capture_id, t.content AS name, thread_id, start_tsc / nullif(clocks_per_second, 0) AS start_s,
       (end_tsc - start_tsc)::HUGEINT * 1000 / nullif(clocks_per_second, 0) AS duration_ms, depth
FROM zones z
LEFT JOIN expanded_texts t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
LEFT JOIN rates r ON r.capture_id = z.capture_id
