WITH sightings AS (
    SELECT DISTINCT f.capture_id, frame_no, frame_tsc > 2 * median_tsc AS is_slow,
           regexp_replace(name, '[0-9]+', '#', 'g') AS template
    FROM frames f
    JOIN known_zones z ON z.capture_id = f.capture_id AND start_tsc >= frame_start AND start_tsc < frame_end
    WHERE name IS NOT NULL
)
SELECT template, count(*) AS n_frames, count(*) FILTER (is_slow) AS n_slow_frames, avg(is_slow::INTEGER) AS slow_share,
       avg(is_slow::INTEGER) / (SELECT nullif(avg((frame_tsc > 2 * median_tsc)::INTEGER), 0) FROM frames) AS lift
FROM sightings GROUP BY template
