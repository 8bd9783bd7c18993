SELECT name, count(*) AS approx_zones, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM known_zones WHERE name IS NOT NULL GROUP BY name
QUALIFY approx_zones * 200 >= n_total
