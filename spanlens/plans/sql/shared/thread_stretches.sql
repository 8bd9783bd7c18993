-- Each thread's time cut at every start and end, with the number of its zones that are open after each cut.
SELECT capture_id, thread_id, tsc, lead(tsc) OVER w AS next_tsc, sum(sum(change)) OVER w AS n_open
FROM (SELECT capture_id, thread_id, unnest([start_tsc, end_tsc]) AS tsc, unnest([1, -1]) AS change
      FROM zones WHERE thread_id IS NOT NULL AND start_tsc < end_tsc)
GROUP BY capture_id, thread_id, tsc
WINDOW w AS (PARTITION BY capture_id, thread_id ORDER BY tsc)
