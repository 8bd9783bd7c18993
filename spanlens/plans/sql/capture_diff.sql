WITH shares AS (
    SELECT capture_id, name, excl FROM profiles WHERE name IS NOT NULL AND excl IS NOT NULL
), runs AS (
    SELECT capture_id,
           lag(capture_id) OVER (PARTITION BY platform, scene ORDER BY started_at, capture_id) AS previous_id
    FROM captures
    WHERE platform IS NOT NULL AND scene IS NOT NULL AND started_at IS NOT NULL
      AND capture_id IN (SELECT capture_id FROM shares)
    QUALIFY previous_id IS NOT NULL
)
SELECT capture_id, previous_id, name, b.excl AS excl_before, a.excl AS excl_after,
       coalesce(a.excl, 0) - coalesce(b.excl, 0) AS excl_change,
       CASE WHEN b.excl IS NULL THEN 'added' WHEN a.excl IS NULL THEN 'removed' ELSE 'both' END AS presence
FROM (SELECT r.*, name, excl FROM runs r JOIN shares s ON s.capture_id = r.capture_id) a
FULL JOIN (SELECT r.*, name, excl FROM runs r JOIN shares s ON s.capture_id = r.previous_id) b
USING (capture_id, previous_id, name)
