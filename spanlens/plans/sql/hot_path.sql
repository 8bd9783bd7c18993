WITH RECURSIVE usable AS (
    SELECT capture_id, thread_id, depth, start_tsc, end_tsc, fullname_id, end_tsc - start_tsc AS duration_tsc
    FROM zones WHERE thread_id IS NOT NULL AND start_tsc <= end_tsc
), chain AS (
    SELECT * FROM usable WHERE depth = 0
    QUALIFY row_number() OVER (PARTITION BY capture_id, thread_id
                               ORDER BY duration_tsc DESC, start_tsc, fullname_id NULLS LAST) = 1
    UNION ALL
    SELECT c.*
    FROM chain p
    JOIN usable c ON c.capture_id = p.capture_id AND c.thread_id = p.thread_id AND c.depth = p.depth + 1
                 AND c.start_tsc >= p.start_tsc AND c.end_tsc <= p.end_tsc
    QUALIFY row_number() OVER (PARTITION BY c.capture_id, c.thread_id
                               ORDER BY c.duration_tsc DESC, c.start_tsc, c.fullname_id NULLS LAST) = 1
)
SELECT z.capture_id, thread_id, depth, t.content AS name, start_tsc, duration_tsc
FROM chain z LEFT JOIN expanded_texts t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
