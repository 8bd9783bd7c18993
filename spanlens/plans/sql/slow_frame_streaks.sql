SELECT capture_id, min(frame_no) AS first_frame_no, count(*) AS n_frames, min(frame_start) AS start_tsc,
       max(frame_end) AS end_tsc, max(frame_tsc) AS worst_tsc
FROM (SELECT *, count(*) FILTER (frame_tsc <= 2 * median_tsc) OVER (PARTITION BY capture_id ORDER BY frame_no) AS n_fast
      FROM frames)
WHERE frame_tsc > 2 * median_tsc
GROUP BY capture_id, n_fast
