SELECT capture_id, name, count(*) AS n_zones, sum(tsc)::BIGINT AS total_tsc, max(tsc) AS max_tsc
FROM known_zones GROUP BY ALL
