SELECT capture_id, fullname_id, false AS by_depth, NULL::INTEGER AS depth, sum(end_tsc - start_tsc)::BIGINT AS total_tsc
FROM zones GROUP BY capture_id, fullname_id
UNION ALL
SELECT capture_id, fullname_id, true, depth, sum(end_tsc - start_tsc)::BIGINT
FROM zones GROUP BY capture_id, fullname_id, depth
