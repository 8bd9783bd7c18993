-- The exclusive-time profile of each capture.
SELECT capture_id,
       (sum(self_tsc) * 100000 // nullif(elapsed_tsc, 0))::BIGINT AS excl,
       (sum(tsc) * 100000 // nullif(elapsed_tsc, 0))::BIGINT AS incl,
       count(DISTINCT start_tsc) AS num_inst, name, min(thread_id) AS thread,
       sum(greatest(n_children, 1))::BIGINT AS num_parts, min(depth) AS min_depth, max(depth) AS max_depth
FROM self_timed JOIN elapsed USING (capture_id)
WHERE is_known
GROUP BY capture_id, name, elapsed_tsc
