SELECT capture_id, sum(tsc)::BIGINT AS time, name AS fullname FROM known_zones GROUP BY capture_id, name
