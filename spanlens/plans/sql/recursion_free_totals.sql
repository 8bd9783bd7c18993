SELECT capture_id, name, coalesce(sum(length * n_open), 0)::BIGINT AS summed_tsc,
       coalesce(sum(length) FILTER (n_open > 0), 0)::BIGINT AS covered_tsc
FROM (SELECT capture_id, name, lead(cut) OVER w - cut AS length, sum(sum(change)) OVER w AS n_open
      FROM (SELECT capture_id, thread_id, name, unnest([start_tsc, end_tsc]) AS cut, unnest([1, -1]) AS change
            FROM measured_zones WHERE thread_id IS NOT NULL)
      GROUP BY capture_id, thread_id, name, cut
      WINDOW w AS (PARTITION BY capture_id, thread_id, name ORDER BY cut))
GROUP BY capture_id, name
