-- The cycle rate between each capture's two middle samples.
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY capture_id) AS n,
           row_number() OVER (PARTITION BY capture_id ORDER BY tick NULLS FIRST, tsc NULLS FIRST) - 1 AS place
    FROM clock_ticks
)
SELECT a.capture_id, (b.tsc - a.tsc)::DOUBLE / nullif(b.tick - a.tick, 0) * ticks_per_second AS clocks_per_second
FROM placed a
JOIN placed b ON b.capture_id = a.capture_id AND b.place = a.place + 1
JOIN tick_rates r ON r.capture_id = a.capture_id
WHERE a.place = a.n // 2
