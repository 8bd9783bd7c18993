SELECT capture_id, tsc AS start_tsc, next_tsc AS end_tsc,
       (next_tick - tick)::HUGEINT * 1000 / ticks_per_second AS frame_ms
FROM segments JOIN tick_rates USING (capture_id)
WHERE ticks_per_second > 0 AND (next_tick - tick)::HUGEINT * 1000 > 25 * ticks_per_second::HUGEINT
