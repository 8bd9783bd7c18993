SELECT platform, build_no, count(DISTINCT capture_id) AS n_captures,
       count(DISTINCT capture_id) - count(DISTINCT capture_id) FILTER (ms > 20) AS n_smooth_captures,
       count(*) AS n_frames, count(*) FILTER (ms > 20) AS n_late_frames, avg((ms > 20)::INTEGER) AS late_share,
       sum(greatest(ms - 20, 0)) AS overrun_ms, max(ms) AS worst_ms
FROM (SELECT capture_id, frame_tsc::DOUBLE * 1000 / clocks_per_second AS ms
      FROM frames JOIN rates USING (capture_id) WHERE clocks_per_second > 0)
LEFT JOIN captures USING (capture_id)
GROUP BY platform, build_no
