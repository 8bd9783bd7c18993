-- The cycles that each capture spans.
SELECT capture_id, max(end_tsc) - min(start_tsc) AS elapsed_tsc FROM zones GROUP BY capture_id
