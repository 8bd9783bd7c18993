SELECT capture_id, name, thread_id, start_tsc, tsc AS duration_tsc, median_tsc,
       quantile_disc(abs(tsc - median_tsc), 0.5) OVER (PARTITION BY capture_id, name) AS mad_tsc
FROM (SELECT *, quantile_disc(tsc, 0.5) OVER w AS median_tsc FROM measured_zones
      WINDOW w AS (PARTITION BY capture_id, name) QUALIFY count(*) OVER w >= 10)
QUALIFY tsc > median_tsc + 10 * mad_tsc::HUGEINT
