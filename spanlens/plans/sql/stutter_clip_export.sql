WITH slow AS (
    SELECT * FROM frames WHERE frame_tsc > 2 * median_tsc::HUGEINT
), kept AS (
    SELECT * FROM zones z WHERE start_tsc <= end_tsc AND EXISTS (
        SELECT 1 FROM slow s WHERE s.capture_id = z.capture_id AND frame_start <= end_tsc AND start_tsc < frame_end)
), used AS (
    SELECT DISTINCT capture_id, unnest([fullname_id, filename_id, path_id]) AS id FROM kept
)
SELECT capture_id,
       (SELECT count(*) FROM kept WHERE capture_id = c.capture_id) AS n_zones,
       (SELECT count(*) FROM expanded_texts JOIN used USING (capture_id, id) WHERE capture_id = c.capture_id) AS n_texts,
       (SELECT count(*) FROM clock_ticks WHERE capture_id = c.capture_id) AS n_ticks,
       (SELECT count(*) FROM session_info WHERE capture_id = c.capture_id) AS n_sessions,
       (SELECT sum(end_tsc - start_tsc)::BIGINT FROM kept WHERE capture_id = c.capture_id) AS total_tsc
FROM (SELECT DISTINCT capture_id FROM slow) c
