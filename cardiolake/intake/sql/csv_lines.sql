-- Every non-empty line with its unquoted cells and its file's header.
WITH split AS (
    SELECT file_id, line_no, line_text,
        [
            CASE WHEN cell LIKE '"%'
                THEN replace(regexp_extract(cell, '(?s)^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                    || regexp_extract(cell, '(?s)^"((?:[^"]|"")*)"?(.*)', 2)
                ELSE cell
            END
            FOR cell IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
        ] AS cells
    FROM intake_lines
    WHERE line_text <> ''
)
SELECT *, first_value(cells) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM split
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
