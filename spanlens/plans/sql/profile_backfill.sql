SELECT uploaded_at::DATE AS upload_day, capture_id, name, excl, incl FROM profiles LEFT JOIN captures USING (capture_id)
