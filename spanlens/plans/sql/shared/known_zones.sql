-- The zones that have a dictionary entry, with its text and their capture's platform and build.
SELECT z.*, z.end_tsc - z.start_tsc AS tsc, t.content AS name, c.platform, c.build_no
FROM zones z
JOIN expanded_texts t ON t.capture_id = z.capture_id AND t.id = z.fullname_id
LEFT JOIN captures c ON c.capture_id = z.capture_id
