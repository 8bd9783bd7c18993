SELECT capture_id, regexp_replace(name, '[0-9]+', '#', 'g') AS template, sum(n)::BIGINT AS n_zones,
       count(*) AS n_names, sum(total)::BIGINT AS total_tsc,
       first(name ORDER BY total DESC NULLS LAST, name) AS top_name
FROM (SELECT capture_id, name, count(*) AS n, sum(tsc) AS total FROM known_zones WHERE name IS NOT NULL GROUP BY ALL)
GROUP BY ALL
