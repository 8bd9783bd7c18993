SELECT capture_id, thread_id, depth, start_tsc, end_tsc, fullname_id, name FROM known_zones
