SELECT capture_id,
       (row_number() OVER (PARTITION BY capture_id
                           ORDER BY self_tsc DESC, folder NULLS LAST, file_name NULLS LAST, line NULLS LAST)
       )::INTEGER AS position,
       folder, file_name, line, n_zones, self_tsc
FROM (SELECT z.capture_id, p.content AS folder, f.content AS file_name, line, count(*) AS n_zones,
             sum(self_tsc)::BIGINT AS self_tsc
      FROM self_timed z
      LEFT JOIN expanded_texts p ON p.capture_id = z.capture_id AND p.id = z.path_id
      LEFT JOIN expanded_texts f ON f.capture_id = z.capture_id AND f.id = z.filename_id
      WHERE tsc IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
