WITH points AS (
    SELECT capture_id, (tick - min(tick) OVER w)::DOUBLE AS x, (tsc - min(tsc) OVER w)::DOUBLE AS y
    FROM (SELECT DISTINCT * FROM clock_ticks WHERE tick IS NOT NULL AND tsc IS NOT NULL)
    WINDOW w AS (PARTITION BY capture_id)
), fits AS (
    SELECT capture_id, count(*) AS n, CASE WHEN max(x) > 0 THEN regr_slope(y, x) END AS slope,
           CASE WHEN max(x) > 0 AND max(y) > 0 THEN regr_r2(y, x) END AS r_squared
    FROM points GROUP BY capture_id
)
SELECT capture_id, coalesce(n, 0) AS n_samples, slope AS clocks_per_tick,
       slope * ticks_per_second AS clocks_per_second, r_squared
FROM (SELECT DISTINCT capture_id FROM clock_ticks)
LEFT JOIN fits USING (capture_id) LEFT JOIN tick_rates USING (capture_id)
