SELECT z.capture_id, count(*) AS n_zones, count(*) - any_value(n_distinct) AS n_repeats,
       count(*) FILTER (thread_id IS NULL OR depth IS NULL OR tsc IS NULL) AS n_incomplete,
       count(*) FILTER (tsc < 0) AS n_inverted,
       count(*) FILTER (thread_id IS NOT NULL AND tsc IS NOT NULL AND depth > 0 AND n_parents IS NULL) AS n_orphans,
       count(*) FILTER (n_parents > 1) AS n_shared,
       count(*) FILTER (n_children > 0 AND self_tsc < 0) AS n_overfull
FROM self_timed z
LEFT JOIN (SELECT child_no, count(*) AS n_parents FROM pairs GROUP BY child_no) ON child_no = zone_no
JOIN (SELECT capture_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM zones) GROUP BY capture_id) d
  ON d.capture_id = z.capture_id
GROUP BY z.capture_id
