WITH builds AS (
    SELECT name, build_no, count(*) AS n, avg(excl) AS mean, var_samp(excl) AS variance,
           row_number() OVER (PARTITION BY name ORDER BY build_no) AS place
    FROM profiles JOIN captures USING (capture_id)
    WHERE name IS NOT NULL AND excl IS NOT NULL AND build_no IS NOT NULL
    GROUP BY name, build_no
)
SELECT a.name, a.build_no, b.build_no AS previous_build_no, b.n AS n_before, a.n AS n_after,
       b.mean AS mean_before, a.mean AS mean_after,
       (a.mean - b.mean) / nullif(sqrt(a.variance / a.n + b.variance / b.n), 0) AS t_score
FROM builds a JOIN builds b ON b.name = a.name AND b.place = a.place - 1
