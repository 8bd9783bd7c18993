-- Each capture's thread with the most distinct zone starts.
SELECT capture_id, thread_id FROM zones WHERE thread_id IS NOT NULL AND start_tsc < end_tsc
GROUP BY capture_id, thread_id
QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY count(DISTINCT start_tsc) DESC, thread_id) = 1
