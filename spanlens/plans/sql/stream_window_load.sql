SELECT capture_id, thread_id, end_tsc - (end_tsc % 100000000 + 100000000) % 100000000 AS window_tsc,
       count(*) AS n_zones,
       coalesce(sum(end_tsc - start_tsc) FILTER (depth = 0), 0)::BIGINT AS outer_tsc,
       max(end_tsc - start_tsc) AS max_tsc, max(depth) AS max_depth
FROM zones WHERE thread_id IS NOT NULL AND start_tsc <= end_tsc GROUP BY ALL
