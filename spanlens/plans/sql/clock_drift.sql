SELECT capture_id, count(cycles) AS n_steps, count(*) FILTER (cycles = 0) AS n_stalled,
       count(*) FILTER (ticks = 0) AS n_frozen, count(*) FILTER (ticks < 0) AS n_backward,
       min(ratio) AS min_ratio, quantile_disc(ratio, 0.5) AS median_ratio, max(ratio) AS max_ratio
FROM (SELECT DISTINCT capture_id FROM clock_ticks)
LEFT JOIN (SELECT capture_id, tsc - lag(tsc) OVER w AS cycles, tick - lag(tick) OVER w AS ticks,
                  CASE WHEN cycles > 0 AND ticks > 0 THEN cycles / ticks END AS ratio
           FROM (SELECT DISTINCT * FROM clock_ticks WHERE tick IS NOT NULL AND tsc IS NOT NULL)
           WINDOW w AS (PARTITION BY capture_id ORDER BY tsc, tick)) USING (capture_id)
GROUP BY capture_id
