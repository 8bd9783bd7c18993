SELECT capture_id, num_inst, name, thread, num_parts, min_depth, max_depth FROM profiles
