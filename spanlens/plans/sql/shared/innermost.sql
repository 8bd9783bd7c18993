-- Each thread's time from one zone start or end until the next, with its innermost zone then.
WITH usable AS (
    SELECT DISTINCT capture_id, thread_id, depth, start_tsc, end_tsc, fullname_id
    FROM zones WHERE thread_id IS NOT NULL AND start_tsc < end_tsc
), stretches AS (
    SELECT *, lead(since) OVER (PARTITION BY capture_id, thread_id ORDER BY since) AS until
    FROM (SELECT DISTINCT capture_id, thread_id, unnest([start_tsc, end_tsc]) AS since FROM usable)
)
SELECT s.*, z.depth, t.content AS name, z.start_tsc IS NULL AS idle
FROM stretches s
LEFT JOIN usable z ON z.capture_id = s.capture_id AND z.thread_id = s.thread_id
                  AND z.start_tsc <= s.since AND s.since < z.end_tsc
LEFT JOIN expanded_texts t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
QUALIFY row_number() OVER (PARTITION BY s.capture_id, s.thread_id, s.since
                           ORDER BY z.depth DESC NULLS LAST, z.start_tsc DESC, z.fullname_id NULLS LAST) = 1
