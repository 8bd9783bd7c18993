WITH observations AS (
    SELECT platform, build_no, capture_id, name, quantile_disc(tsc, 0.5) AS median
    FROM measured_zones WHERE platform IS NOT NULL AND build_no IS NOT NULL GROUP BY ALL
), splits AS (
    SELECT s.platform, s.name, s.build_no,
           count(*) FILTER (o.build_no < s.build_no) AS n_before, count(*) FILTER (o.build_no >= s.build_no) AS n_after,
           sum(median) FILTER (o.build_no < s.build_no) AS earlier,
           sum(median) FILTER (o.build_no >= s.build_no) AS later
    FROM (SELECT DISTINCT platform, name, build_no FROM observations) s
    JOIN observations o ON o.platform = s.platform AND o.name = s.name
    GROUP BY ALL
)
SELECT platform, name, build_no, n_before, n_after, earlier / n_before AS mean_before_tsc,
       later / n_after AS mean_after_tsc
FROM splits WHERE n_before > 0
QUALIFY row_number() OVER (PARTITION BY platform, name
                           ORDER BY pow(later * n_before - earlier * n_after, 2) / (n_before * n_after) DESC,
                                    build_no) = 1
