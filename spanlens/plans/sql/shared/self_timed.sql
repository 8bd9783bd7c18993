-- Every zone with its children, its self time and its name.
SELECT z.*, coalesce(k.n, 0) AS n_children, (z.tsc - coalesce(k.tsc, 0))::BIGINT AS self_tsc,
       t.content AS name, t.id IS NOT NULL AS is_known
FROM numbered_zones z
LEFT JOIN (SELECT parent_no, count(*) AS n, sum(child_tsc) AS tsc FROM pairs GROUP BY parent_no) k
  ON k.parent_no = z.zone_no
LEFT JOIN expanded_texts t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
