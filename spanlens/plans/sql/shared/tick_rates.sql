-- The captures that reported exactly one tick rate.
SELECT capture_id, min(ticks_per_second) AS ticks_per_second
FROM session_info
GROUP BY capture_id
HAVING count(DISTINCT ticks_per_second) = 1
