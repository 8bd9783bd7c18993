-- The fewest calls from each name to each other, by breadth-first search with the set of names seen so far.
WITH RECURSIVE search AS (
    SELECT capture_id, caller, 1 AS hops, list(callee) AS rim, list(callee) AS seen FROM edges GROUP BY capture_id,
           caller
    UNION ALL
    SELECT s.capture_id, s.caller, s.hops + 1, list(DISTINCT e.callee), any_value(s.seen) || list(DISTINCT e.callee)
    FROM (SELECT capture_id, caller, hops, seen, unnest(rim) AS via FROM search) s
    JOIN edges e ON e.capture_id = s.capture_id AND e.caller = s.via
    WHERE NOT list_contains(s.seen, e.callee)
    GROUP BY s.capture_id, s.caller, s.hops
)
SELECT capture_id, caller, unnest(rim) AS callee, hops FROM search
