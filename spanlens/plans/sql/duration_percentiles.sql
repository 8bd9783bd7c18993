SELECT name, n AS n_zones, ms[(n * 50 + 99) // 100] AS p50_ms, ms[(n * 95 + 99) // 100] AS p95_ms,
       ms[(n * 99 + 99) // 100] AS p99_ms, ms[n] AS max_ms
FROM (SELECT name, count(*) AS n, list_sort(list(tsc::DOUBLE * 1000 / clocks_per_second)) AS ms
      FROM measured_zones JOIN rates USING (capture_id) WHERE clocks_per_second > 0 GROUP BY name)
