SELECT platform, name, CASE WHEN tsc = 0 THEN 0 ELSE 1::BIGINT << (length(bin(tsc)) - 1) END AS from_tsc,
       count(*) AS n_zones, count(DISTINCT capture_id) AS n_captures, sum(tsc)::BIGINT AS total_tsc
FROM measured_zones GROUP BY ALL
