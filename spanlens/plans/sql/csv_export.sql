SELECT capture_id, id, coalesce(content, '') AS content FROM expanded_texts
