SELECT capture_id, name, count(*) AS n_zones, avg(tsc) AS mean_tsc, regr_slope(tsc, x) * max(x) AS growth_tsc,
       CASE WHEN min(tsc) < max(tsc) THEN corr(tsc, x) END AS correlation
FROM (SELECT *, (start_tsc - min(start_tsc) OVER (PARTITION BY capture_id, name))::DOUBLE AS x FROM measured_zones)
GROUP BY capture_id, name
HAVING count(*) >= 30 AND max(x) > 0
