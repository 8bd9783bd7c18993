WITH RECURSIVE walk AS (
    SELECT *, CASE WHEN name = 'Think agents' THEN 0 END AS distance FROM tree WHERE parent IS NULL
    UNION ALL
    SELECT t.*, CASE WHEN t.name = 'Think agents' THEN 0 ELSE w.distance + 1 END
    FROM walk w JOIN tree t ON t.parent = w.node
)
SELECT capture_id, name, count(*) AS n_nodes, sum(self_tsc)::BIGINT AS self_tsc, max(distance) AS max_distance
FROM walk WHERE distance IS NOT NULL GROUP BY ALL
