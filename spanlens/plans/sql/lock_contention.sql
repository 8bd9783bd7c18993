WITH visits AS (
    SELECT * FROM zones WHERE lock_ptr != 0 AND thread_id IS NOT NULL AND start_tsc < end_tsc
), cuts AS (
    SELECT *, lead(cut) OVER (PARTITION BY capture_id, lock_ptr ORDER BY cut) - cut AS length
    FROM (SELECT DISTINCT capture_id, lock_ptr, unnest([start_tsc, end_tsc]) AS cut FROM visits)
), crowds AS (
    SELECT c.capture_id, c.lock_ptr, cut, length, count(DISTINCT thread_id) AS n
    FROM cuts c
    JOIN visits v ON v.capture_id = c.capture_id AND v.lock_ptr = c.lock_ptr AND start_tsc <= cut AND cut < end_tsc
    GROUP BY ALL
)
SELECT *
FROM (SELECT capture_id, lock_ptr, count(*) AS n_zones, count(DISTINCT thread_id) AS n_threads FROM visits GROUP BY ALL)
JOIN (SELECT capture_id, lock_ptr, sum(length)::BIGINT AS used_tsc,
             coalesce(sum(length) FILTER (n > 1), 0)::BIGINT AS contended_tsc, max(n)::INTEGER AS peak_threads
      FROM crowds GROUP BY ALL) USING (capture_id, lock_ptr)
