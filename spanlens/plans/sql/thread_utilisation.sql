SELECT capture_id, thread_id, (sum(next_tsc - tsc) FILTER (n_open > 0))::BIGINT AS busy_tsc,
       count(next_tsc) FILTER (n_open = 0) AS n_gaps,
       coalesce(max(next_tsc - tsc) FILTER (n_open = 0), 0) AS longest_gap_tsc, busy_tsc / elapsed_tsc AS busy_share
FROM thread_stretches JOIN elapsed USING (capture_id)
GROUP BY capture_id, thread_id, elapsed_tsc
