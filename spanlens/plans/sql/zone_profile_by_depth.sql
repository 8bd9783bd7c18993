SELECT capture_id,
       (sum(self_tsc) * 100000 // nullif(elapsed_tsc, 0))::BIGINT AS excl,
       (sum(tsc) * 100000 // nullif(elapsed_tsc, 0))::BIGINT AS incl,
       count(DISTINCT start_tsc) AS num_inst, name, min(thread_id) AS thread,
       sum(greatest(n_children, 1))::BIGINT AS num_parts, depth AS min_depth, depth AS max_depth
FROM self_timed JOIN elapsed USING (capture_id)
WHERE is_known AND depth IS NOT NULL
GROUP BY capture_id, name, depth, elapsed_tsc
