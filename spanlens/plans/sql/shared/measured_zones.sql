-- The named zones that do not end before they start.
SELECT * FROM known_zones WHERE name IS NOT NULL AND start_tsc <= end_tsc
