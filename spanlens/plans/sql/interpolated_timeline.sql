WITH instants AS (
    SELECT c.capture_id, counter,
           (tick + (counter - tsc)::DOUBLE * (next_tick - tick) / (next_tsc - tsc)) / nullif(ticks_per_second, 0) AS s
    FROM (SELECT DISTINCT capture_id, unnest([start_tsc, end_tsc]) AS counter FROM zones) c
    JOIN segments g ON g.capture_id = c.capture_id AND (is_first OR counter >= tsc) AND (is_last OR counter < next_tsc)
    JOIN tick_rates r ON r.capture_id = c.capture_id
)
SELECT z.capture_id, thread_id, fullname_id, start_tsc, end_tsc, a.s AS start_s, b.s AS end_s
FROM zones z
LEFT JOIN instants a ON a.capture_id = z.capture_id AND a.counter = start_tsc
LEFT JOIN instants b ON b.capture_id = z.capture_id AND b.counter = end_tsc
