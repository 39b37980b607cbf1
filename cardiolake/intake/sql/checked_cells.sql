-- One row per data line and field: the cell that the field takes, and whether it fails to parse.
WITH located AS (
    SELECT *, list_last([n FOR n IN range(1, len(header) + 1) IF header[n] = source_name]) AS column_no
    FROM {{csv_lines}}, {{record_layout}}
    WHERE NOT is_header
), taken AS (
    SELECT *, CASE WHEN column_no IS NULL THEN fallback ELSE cells[column_no] END AS cell
    FROM located
)
SELECT file_id, line_no, line_text, len(cells) <> len(header) AS ragged, field_no, field_name, cell,
    CASE kind
        WHEN 'int' THEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND try_cast(cell AS INTEGER) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(cell AS DOUBLE))
        ELSE true
    END IS NOT TRUE AS failed
FROM taken
