WITH RECURSIVE walk AS (
    SELECT capture_id, frame_no, frame_start, frame_end, frame_end AS tsc, thread_id, [thread_id] AS seen, 0 AS step
    FROM frames LEFT JOIN main_threads USING (capture_id)
    UNION ALL
    SELECT p.capture_id, frame_no, frame_start, frame_end, w.tsc, w.waker_thread_id,
           list_append(if(w.tsc = p.tsc, seen, [p.thread_id]), w.waker_thread_id), step + 1
    FROM walk p JOIN thread_wakeups w ON w.capture_id = p.capture_id AND w.thread_id = p.thread_id
    WHERE w.waker_thread_id != w.thread_id AND w.tsc > frame_start
      AND (w.tsc < p.tsc OR w.tsc = p.tsc AND NOT list_contains(seen, w.waker_thread_id))
    QUALIFY row_number() OVER (PARTITION BY p.capture_id, frame_no ORDER BY w.tsc DESC, w.waker_thread_id) = 1
), legs AS (
    SELECT *, coalesce(lead(tsc) OVER (PARTITION BY capture_id, frame_no ORDER BY step), frame_start) AS leg_start
    FROM walk QUALIFY leg_start < tsc
), cuts AS (
    SELECT capture_id, frame_no, frame_end, thread_id, leg_start AS since FROM legs
    UNION
    SELECT capture_id, frame_no, frame_end, thread_id, since
    FROM legs JOIN innermost USING (capture_id, thread_id) WHERE since > leg_start AND since < tsc
), pieces AS (
    SELECT c.*, depth, name, coalesce(idle, true) AS idle
    FROM cuts c LEFT JOIN innermost i
      ON i.capture_id = c.capture_id AND i.thread_id = c.thread_id AND i.since <= c.since AND c.since < i.until
), firsts AS (
    SELECT * FROM pieces
    QUALIFY lag((thread_id, depth, name, idle)) OVER (PARTITION BY capture_id, frame_no ORDER BY since)
            IS DISTINCT FROM (thread_id, depth, name, idle)
)
SELECT capture_id, frame_no, since AS start_tsc,
       coalesce(lead(since) OVER (PARTITION BY capture_id, frame_no ORDER BY since), frame_end) AS end_tsc,
       thread_id, depth, name, idle
FROM firsts
