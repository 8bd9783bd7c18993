SELECT z.capture_id, thread_id, start_tsc, end_tsc, line, name AS fullname_id_text, f.content AS filename_id_text
FROM known_zones z
LEFT JOIN expanded_texts f ON f.capture_id = z.capture_id AND f.id = z.filename_id
WHERE starts_with(name, 'Lock ')
