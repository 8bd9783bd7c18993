SELECT capture_id, coalesce(array_to_string(pieces[1:level], '/'), '') AS folder, level::INTEGER AS level,
       count(*) AS n_zones, sum(self_tsc)::BIGINT AS self_tsc
FROM (SELECT *, unnest(range(len(pieces) + 1)) AS level
      FROM (SELECT z.capture_id, self_tsc, regexp_extract_all(coalesce(p.content, ''), '[^/\\]+') AS pieces
            FROM self_timed z
            LEFT JOIN expanded_texts p ON p.capture_id = z.capture_id AND p.id = z.path_id
            WHERE tsc IS NOT NULL))
GROUP BY ALL
