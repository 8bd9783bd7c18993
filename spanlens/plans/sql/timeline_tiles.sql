WITH drawn AS (
    SELECT *, min(start_tsc) OVER w AS origin, (max(end_tsc) OVER w - min(start_tsc) OVER w + 31) // 32 AS width
    FROM measured_zones WHERE thread_id IS NOT NULL AND depth IS NOT NULL AND tsc > 0
    WINDOW w AS (PARTITION BY capture_id)
), per_name AS (
    SELECT capture_id, thread_id, depth, tile_no::INTEGER AS tile_no, name, count(*) AS n, sum(overlap) AS total
    FROM (SELECT *,
                 least(end_tsc, origin + (tile_no + 1) * width)
                     - greatest(start_tsc, origin + tile_no * width) AS overlap
          FROM (SELECT *, unnest(range(32)) AS tile_no FROM drawn))
    WHERE overlap > 0 GROUP BY ALL
)
SELECT capture_id, thread_id, depth, tile_no, sum(n)::BIGINT AS n_zones,
       first(p.name ORDER BY total DESC, p.name) AS name, max(total)::BIGINT AS name_tsc
FROM per_name p GROUP BY ALL
