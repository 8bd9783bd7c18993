SELECT level, name, CASE WHEN level >= 1 THEN z.platform END AS platform,
       CASE WHEN level = 2 THEN z.build_no END AS build_no,
       count(DISTINCT capture_id) AS n_captures, count(*) AS n_zones,
       sum(tsc::DOUBLE * 1000 / clocks_per_second) AS incl_ms,
       sum(self_tsc::DOUBLE * 1000 / clocks_per_second) AS self_ms
FROM (SELECT *, unnest([0, 1, 2]) AS level
      FROM self_timed JOIN rates USING (capture_id) LEFT JOIN captures USING (capture_id)
      WHERE name IS NOT NULL AND tsc IS NOT NULL AND clocks_per_second > 0) z
GROUP BY ALL
