WITH events AS (
    SELECT capture_id, thread_id, depth, greatest(start_tsc, end_tsc) AS tsc FROM zones
), never_left AS (
    SELECT * FROM zones z
    JOIN (SELECT capture_id, thread_id, max(tsc) AS last_event FROM events GROUP BY ALL) USING (capture_id, thread_id)
    WHERE end_tsc IS NULL AND start_tsc IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM events e WHERE e.capture_id = z.capture_id AND e.thread_id = z.thread_id
                      AND e.tsc > z.start_tsc AND (e.depth <= z.depth OR z.depth IS NULL))
      AND (SELECT count(DISTINCT tsc) FROM clock_ticks k WHERE k.capture_id = z.capture_id AND tsc > last_event) < 2
    QUALIFY row_number() OVER (PARTITION BY capture_id, thread_id
                               ORDER BY start_tsc DESC, depth DESC NULLS FIRST, fullname_id DESC NULLS LAST) = 1
)
SELECT platform, regexp_replace(content, '[0-9]+', '#', 'g') AS template, count(*) AS n_threads,
       count(DISTINCT z.capture_id) AS n_captures, min(build_no) AS first_build_no, max(build_no) AS last_build_no,
       min(z.capture_id) AS example_id
FROM never_left z
LEFT JOIN expanded_texts t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
LEFT JOIN captures c ON c.capture_id = z.capture_id
GROUP BY ALL
