WITH spans AS (
    SELECT DISTINCT capture_id, thread_id, start_tsc, end_tsc, depth, coalesce(depth::BIGINT, 4294967296) AS rank
    FROM zones WHERE thread_id IS NOT NULL AND start_tsc < end_tsc
)
SELECT s.capture_id, s.thread_id, s.start_tsc, s.end_tsc, s.depth,
       (count(*) FILTER (o.start_tsc != s.start_tsc OR o.end_tsc != s.end_tsc OR o.rank < s.rank))::INTEGER
           AS repaired_depth
FROM spans s
JOIN spans o ON o.capture_id = s.capture_id AND o.thread_id = s.thread_id
            AND o.start_tsc <= s.start_tsc AND o.end_tsc >= s.end_tsc
GROUP BY ALL
HAVING s.depth IS DISTINCT FROM repaired_depth
