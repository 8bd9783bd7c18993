-- Every frame, with the lower median frame length of its capture.
SELECT *, frame_end - frame_start AS frame_tsc,
       quantile_disc(frame_end - frame_start, 0.5) OVER (PARTITION BY capture_id) AS median_tsc
FROM (SELECT capture_id, row_number() OVER w - 1 AS frame_no, tsc AS frame_start, lead(tsc) OVER w AS frame_end
      FROM (SELECT DISTINCT capture_id, tsc FROM clock_ticks WHERE tsc IS NOT NULL)
      WINDOW w AS (PARTITION BY capture_id ORDER BY tsc))
WHERE frame_end IS NOT NULL
