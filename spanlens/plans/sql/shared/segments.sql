-- Each pair of neighbouring clock samples, in counter order.
SELECT capture_id, tsc, tick, lead(tsc) OVER w AS next_tsc, lead(tick) OVER w AS next_tick,
       lag(tsc) OVER w IS NULL AS is_first, lead(tsc, 2) OVER w IS NULL AS is_last
FROM (SELECT capture_id, tsc, min(tick) AS tick FROM clock_ticks
      WHERE tick IS NOT NULL AND tsc IS NOT NULL GROUP BY capture_id, tsc)
WINDOW w AS (PARTITION BY capture_id ORDER BY tsc)
QUALIFY next_tsc IS NOT NULL
