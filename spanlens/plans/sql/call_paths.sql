WITH RECURSIVE stacks AS (
    SELECT *, coalesce(name, '?') AS stack FROM tree WHERE parent IS NULL
    UNION ALL
    SELECT t.*, s.stack || ';' || coalesce(t.name, '?') FROM stacks s JOIN tree t ON t.parent = s.node
)
SELECT capture_id, stack, count(*) AS n_nodes, sum(tsc)::BIGINT AS incl_tsc, sum(self_tsc)::BIGINT AS self_tsc
FROM stacks GROUP BY ALL
