-- The calls between names.
SELECT p.capture_id, p.name AS caller, c.name AS callee, count(*) AS n_calls, sum(c.tsc)::BIGINT AS callee_tsc
FROM pairs
JOIN self_timed p ON p.zone_no = parent_no
JOIN self_timed c ON c.zone_no = child_no
WHERE p.name IS NOT NULL AND c.name IS NOT NULL
GROUP BY ALL
