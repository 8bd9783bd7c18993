-- Every cell of the measurement sheet with its value as an integer and as a double.
SELECT row_id, column_name, cell,
       CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN try_cast(bare AS BIGINT) END AS as_long,
       CASE WHEN regexp_full_match(bare, '(?i)[+-]?nan') THEN 'nan'::DOUBLE
            WHEN regexp_full_match(bare, '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)')
            THEN bare::DOUBLE + 0 END AS as_double
FROM (SELECT *, trim(cell, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare
      FROM (SELECT row_id, unnest(['zone_name', 'calls', 'cost_ms']) AS column_name,
                   unnest([zone_name, calls, cost_ms]) AS cell
            FROM sheet_rows))
