SELECT capture_id,
       row_number() OVER (PARTITION BY capture_id ORDER BY p.incl DESC NULLS FIRST, coalesce(p.name, '')) AS position,
       coalesce(p.name, '') AS name, coalesce(p.incl::VARCHAR, '') AS incl
FROM profiles p
