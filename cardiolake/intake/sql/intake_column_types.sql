WITH numbered AS (
    SELECT *, unnest(range(1, len(header) + 1)) AS column_no FROM {{csv_lines}}
), seen AS (
    SELECT file_id, column_no, header[column_no] AS column_name, is_header,
        CASE WHEN NOT is_header THEN nullif(cells[column_no], '') END AS cell
    FROM numbered
)
SELECT file_id, column_no::INTEGER AS column_no, column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(cell AS INTEGER)) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'))
            THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS filled_cells,
    count(*) FILTER (cell IS NULL AND NOT is_header) AS null_cells
FROM seen
GROUP BY file_id, column_no, column_name
