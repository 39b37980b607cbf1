WITH known AS (
    SELECT list(source_name ORDER BY field_no) AS names FROM {{record_layout}}
), judged AS (
    SELECT file_id, line_no, ragged, bool_or(failed) AS rejected FROM {{checked_cells}} GROUP BY ALL
), headers AS (
    SELECT file_id,
        [name FOR name IN names IF NOT list_contains(header, name)] AS missing_columns,
        [name FOR name IN header IF NOT list_contains(names, name)] AS extra_columns
    FROM {{csv_lines}}, known
    WHERE is_header
)
SELECT file_id, missing_columns, extra_columns,
    count(line_no) AS data_lines,
    count(*) FILTER (NOT rejected) AS accepted_lines,
    count(*) FILTER (rejected) AS rejected_lines,
    count(*) FILTER (ragged) AS ragged_lines
FROM headers
LEFT JOIN judged USING (file_id)
GROUP BY ALL
