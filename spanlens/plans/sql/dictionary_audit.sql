WITH ids AS (
    SELECT capture_id FROM zones UNION SELECT capture_id FROM expanded_texts
), used AS (
    SELECT DISTINCT capture_id, unnest([fullname_id, filename_id, path_id]) AS id FROM zones
), entries AS (
    SELECT t.capture_id, count(*) AS n_entries, count(*) - count(content) AS n_null_content,
           count(*) - count(u.id) AS n_unused
    FROM expanded_texts t LEFT JOIN used u ON u.capture_id = t.capture_id AND u.id = t.id
    GROUP BY ALL
), doubled AS (
    SELECT capture_id, count(*) AS n_doubled
    FROM (SELECT capture_id FROM expanded_texts WHERE content IS NOT NULL GROUP BY capture_id,
                 content HAVING count(*) > 1)
    GROUP BY ALL
), dangling AS (
    SELECT z.capture_id, count(*) - count(n.id) AS n_name, count(*) - count(f.id) AS n_file,
           count(*) - count(p.id) AS n_path, sum(end_tsc - start_tsc) FILTER (n.id IS NULL) AS dropped
    FROM zones z
    LEFT JOIN expanded_texts n ON n.capture_id = z.capture_id AND n.id = z.fullname_id
    LEFT JOIN expanded_texts f ON f.capture_id = z.capture_id AND f.id = z.filename_id
    LEFT JOIN expanded_texts p ON p.capture_id = z.capture_id AND p.id = z.path_id
    GROUP BY ALL
)
SELECT capture_id, coalesce(n_entries, 0) AS n_entries, coalesce(n_null_content, 0) AS n_null_content,
       coalesce(n_unused, 0) AS n_unused, coalesce(n_doubled, 0) AS n_doubled_texts,
       coalesce(n_name, 0) AS n_unknown_name, coalesce(n_file, 0) AS n_unknown_file,
       coalesce(n_path, 0) AS n_unknown_path, coalesce(dropped, 0)::BIGINT AS dropped_tsc
FROM ids LEFT JOIN entries USING (capture_id) LEFT JOIN doubled USING (capture_id) LEFT JOIN dangling USING (capture_id)
