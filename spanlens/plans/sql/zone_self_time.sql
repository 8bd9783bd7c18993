SELECT capture_id, thread_id, depth, start_tsc, end_tsc, fullname_id, n_children, self_tsc FROM self_timed
