SELECT z.*, n.content AS fullname_id_text, f.content AS filename_id_text, p.content AS path_id_text
FROM zones z
LEFT JOIN expanded_texts n ON n.capture_id = z.capture_id AND n.id = z.fullname_id
LEFT JOIN expanded_texts f ON f.capture_id = z.capture_id AND f.id = z.filename_id
LEFT JOIN expanded_texts p ON p.capture_id = z.capture_id AND p.id = z.path_id
