WITH starts AS (
    SELECT capture_id, thread_id, start_tsc, max(end_tsc) AS end_tsc, count(*) AS n
    FROM zones WHERE thread_id IS NOT NULL AND start_tsc <= zones.end_tsc GROUP BY ALL
), gaps AS (
    SELECT *, start_tsc - max(end_tsc) OVER (PARTITION BY capture_id, thread_id ORDER BY start_tsc
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM starts
)
SELECT capture_id, thread_id, min(start_tsc) AS start_tsc, max(end_tsc) AS end_tsc, sum(n)::BIGINT AS n_zones
FROM (SELECT *, count(*) FILTER (gap > 1000000) OVER (PARTITION BY capture_id, thread_id ORDER BY start_tsc) AS burst
      FROM gaps)
GROUP BY capture_id, thread_id, burst
