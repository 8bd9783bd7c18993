SELECT row_id, column_name, cell,
       CASE WHEN as_long IS NOT NULL THEN 'int' WHEN as_double IS NOT NULL THEN 'float'
            WHEN cell IS NOT NULL THEN 'text' END AS kind,
       as_long, as_double
FROM typed_cells
