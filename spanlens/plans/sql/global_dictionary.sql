WITH uses AS (
    SELECT content, count(*) FILTER (role = 1) AS n_name, count(*) FILTER (role = 2) AS n_file,
           count(*) FILTER (role = 3) AS n_path
    FROM (SELECT capture_id, unnest([fullname_id, filename_id, path_id]) AS id, unnest([1, 2, 3]) AS role FROM zones)
    JOIN expanded_texts USING (capture_id, id)
    GROUP BY content
)
SELECT content, row_number() OVER (ORDER BY content) AS global_id, n_entries, n_captures,
       coalesce(n_name, 0) AS n_as_name, coalesce(n_file, 0) AS n_as_file, coalesce(n_path, 0) AS n_as_path
FROM (SELECT content, count(*) AS n_entries, count(DISTINCT capture_id) AS n_captures
      FROM expanded_texts WHERE content IS NOT NULL GROUP BY content)
LEFT JOIN uses USING (content)
