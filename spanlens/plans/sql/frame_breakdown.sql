SELECT z.capture_id, frame_no, name, count(*) AS n_zones,
       sum(least(end_tsc, frame_end) - greatest(start_tsc, frame_start))::BIGINT AS overlap_tsc
FROM measured_zones z
JOIN frames f ON f.capture_id = z.capture_id AND start_tsc < frame_end AND end_tsc > frame_start
WHERE tsc > 0 GROUP BY ALL
