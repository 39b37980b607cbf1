SELECT file_id, line_no, field_name AS failed_field,
    CASE WHEN cell IS NULL THEN 'missing' WHEN trim(cell, ' ') = '' THEN 'blank' ELSE 'invalid' END AS reason,
    cell AS raw_cell, line_text
FROM {{checked_cells}}
WHERE failed
QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY field_no) = 1
