SELECT row_id, cell AS cost_ms,
       row_number() OVER (ORDER BY cell IS NULL, as_double NULLS LAST, as_long NULLS LAST, cell, row_id)
           AS position_asc,
       row_number() OVER (ORDER BY cell IS NULL, as_double DESC NULLS FIRST, as_long DESC NULLS FIRST, cell DESC, row_id
       ) AS position_desc
FROM typed_cells WHERE column_name = 'cost_ms'
