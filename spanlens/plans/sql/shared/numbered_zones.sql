-- Every zone with a number of its own and its duration.
SELECT *, end_tsc - start_tsc AS tsc,
       row_number() OVER (ORDER BY capture_id, thread_id, depth, start_tsc, end_tsc, fullname_id, filename_id,
                                   path_id, line, flags, process_id, lock_ptr) AS zone_no
FROM zones
