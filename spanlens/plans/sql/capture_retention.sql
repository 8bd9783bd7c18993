WITH expired AS (
    SELECT capture_id FROM captures WHERE uploaded_at < (SELECT max(uploaded_at) FROM captures) - INTERVAL 720 HOUR
), every_capture AS (
    SELECT capture_id, capture_id NOT IN (SELECT capture_id FROM expired) AS is_kept
    FROM (SELECT capture_id FROM captures UNION SELECT capture_id FROM zones UNION SELECT capture_id FROM expanded_texts
          UNION SELECT capture_id FROM clock_ticks UNION SELECT capture_id FROM session_info)
)
SELECT capture_id, if(is_kept, 'kept', 'expired') AS action,
       (SELECT count(*) FROM zones WHERE capture_id = c.capture_id AND is_kept) AS n_zones,
       (SELECT count(*) FROM expanded_texts WHERE capture_id = c.capture_id AND is_kept) AS n_texts,
       (SELECT count(*) FROM clock_ticks WHERE capture_id = c.capture_id AND is_kept) AS n_ticks,
       (SELECT count(*) FROM session_info WHERE capture_id = c.capture_id AND is_kept) AS n_sessions,
       (SELECT count(*) FROM profiles WHERE capture_id = c.capture_id AND NOT is_kept) AS n_archived,
       (SELECT sum(excl)::BIGINT FROM profiles WHERE capture_id = c.capture_id AND NOT is_kept) AS archived_excl
FROM every_capture c
