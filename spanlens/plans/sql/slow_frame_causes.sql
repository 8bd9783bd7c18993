WITH slow AS (
    SELECT * FROM frames WHERE frame_tsc > 2 * median_tsc
), per_name AS (
    SELECT f.capture_id, frame_no, name, sum(self_tsc)::BIGINT AS self_tsc
    FROM slow f JOIN self_timed z ON z.capture_id = f.capture_id AND start_tsc >= frame_start AND start_tsc < frame_end
    WHERE name IS NOT NULL AND end_tsc IS NOT NULL GROUP BY ALL
)
SELECT capture_id, frame_no, frame_tsc, name, self_tsc
FROM slow LEFT JOIN per_name USING (capture_id, frame_no)
QUALIFY row_number() OVER (PARTITION BY capture_id, frame_no ORDER BY self_tsc DESC, name) = 1
