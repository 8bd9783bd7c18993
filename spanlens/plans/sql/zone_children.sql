SELECT p.capture_id, p.thread_id, p.depth, p.start_tsc, p.end_tsc, p.fullname_id,
       c.start_tsc AS child_start_tsc, c.end_tsc AS child_end_tsc, c.fullname_id AS child_fullname_id
FROM numbered_zones p
LEFT JOIN pairs ON parent_no = p.zone_no
LEFT JOIN numbered_zones c ON c.zone_no = child_no
