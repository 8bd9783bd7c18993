-- Every node of the call trees with its one parent, its name and its self time.
WITH nodes AS (
    SELECT *, end_tsc - start_tsc AS tsc,
           row_number() OVER (ORDER BY capture_id, thread_id, depth, start_tsc DESC, end_tsc,
           fullname_id NULLS LAST) AS node
    FROM (SELECT DISTINCT capture_id, thread_id, depth, start_tsc, end_tsc, fullname_id FROM zones
          WHERE thread_id IS NOT NULL AND depth IS NOT NULL AND start_tsc <= end_tsc)
), parents AS (
    SELECT c.node, c.tsc, min(p.node) AS parent
    FROM nodes c
    JOIN nodes p ON p.capture_id = c.capture_id AND p.thread_id = c.thread_id AND p.depth = c.depth - 1
                AND p.start_tsc <= c.start_tsc AND p.end_tsc >= c.end_tsc
    GROUP BY c.node, c.tsc
)
SELECT n.capture_id, n.node, p.parent, t.content AS name, n.tsc, n.tsc - coalesce(k.tsc, 0) AS self_tsc
FROM nodes n
LEFT JOIN parents p ON p.node = n.node
LEFT JOIN (SELECT parent, sum(tsc) AS tsc FROM parents GROUP BY parent) k ON k.parent = n.node
LEFT JOIN expanded_texts t ON t.capture_id = n.capture_id AND t.id = n.fullname_id
