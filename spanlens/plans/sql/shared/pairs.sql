-- Every parent row with each of its child rows, by a plain range join.
SELECT p.zone_no AS parent_no, c.zone_no AS child_no, c.tsc AS child_tsc
FROM numbered_zones p
JOIN numbered_zones c
  ON c.capture_id = p.capture_id AND c.thread_id = p.thread_id AND c.depth = p.depth + 1
 AND c.start_tsc BETWEEN p.start_tsc AND p.end_tsc AND c.end_tsc <= p.end_tsc
