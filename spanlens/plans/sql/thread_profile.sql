SELECT *, row_number() OVER w AS position, (sum(self_tsc) OVER w)::BIGINT AS running_self_tsc
FROM (SELECT capture_id, thread_id, name, count(*) AS n_zones, sum(tsc)::BIGINT AS incl_tsc,
             sum(self_tsc)::BIGINT AS self_tsc
      FROM self_timed WHERE name IS NOT NULL AND thread_id IS NOT NULL AND tsc IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY capture_id, thread_id ORDER BY self_tsc DESC, name)
