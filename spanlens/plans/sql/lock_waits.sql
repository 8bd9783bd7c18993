WITH at_locks AS (
    SELECT DISTINCT capture_id, lock_ptr, thread_id, start_tsc, end_tsc FROM zones
    WHERE lock_ptr != 0 AND thread_id IS NOT NULL AND start_tsc < end_tsc
), visits AS (
    SELECT capture_id, lock_ptr, thread_id, end_tsc, greatest(start_tsc, max(end_tsc) OVER earlier) AS arrival
    FROM at_locks
    WINDOW earlier AS (PARTITION BY capture_id, lock_ptr, thread_id ORDER BY start_tsc, end_tsc
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY arrival < end_tsc
), moments AS (
    SELECT *, lead(tsc) OVER (PARTITION BY capture_id, lock_ptr ORDER BY tsc) - tsc AS lasts
    FROM (SELECT DISTINCT capture_id, lock_ptr, unnest([arrival, end_tsc]) AS tsc FROM visits)
), present AS (
    SELECT *, first(thread_id) OVER (PARTITION BY capture_id, lock_ptr, tsc ORDER BY arrival, end_tsc, thread_id) AS holder_id
    FROM moments JOIN visits USING (capture_id, lock_ptr) WHERE arrival <= tsc AND tsc < end_tsc
), waits AS (
    SELECT capture_id, lock_ptr, holder_id, thread_id AS waiter_id, arrival, sum(lasts)::BIGINT AS tsc
    FROM present WHERE holder_id != thread_id GROUP BY ALL
)
SELECT capture_id, lock_ptr, holder_id, waiter_id, count(*) AS n_waits, sum(tsc)::BIGINT AS waited_tsc,
       max(tsc) AS longest_tsc
FROM waits GROUP BY ALL
