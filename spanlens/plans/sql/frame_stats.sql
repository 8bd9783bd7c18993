SELECT capture_id, n AS n_frames, list_avg(lengths) * 1000 / rate AS mean_ms,
       lengths[(n * 50 + 99) // 100]::DOUBLE * 1000 / rate AS p50_ms,
       lengths[(n * 99 + 99) // 100]::DOUBLE * 1000 / rate AS p99_ms, lengths[n]::DOUBLE * 1000 / rate AS max_ms
FROM (SELECT capture_id, count(*) AS n, list(frame_tsc ORDER BY frame_tsc) AS lengths FROM frames GROUP BY capture_id)
LEFT JOIN (SELECT capture_id, clocks_per_second AS rate FROM rates WHERE clocks_per_second > 0) USING (capture_id)
