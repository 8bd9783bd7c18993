SELECT capture_id, n_busy::INTEGER AS n_busy, sum(length)::BIGINT AS total_tsc, max(length) AS longest_tsc
FROM (SELECT capture_id, sum(sum(change)) OVER w AS n_busy, lead(cut) OVER w - cut AS length
      FROM (SELECT capture_id, unnest([tsc, next_tsc]) AS cut, unnest([1, -1]) AS change
            FROM thread_stretches WHERE n_open > 0)
      GROUP BY capture_id, cut HAVING sum(change) != 0
      WINDOW w AS (PARTITION BY capture_id ORDER BY cut))
WHERE length IS NOT NULL GROUP BY ALL
