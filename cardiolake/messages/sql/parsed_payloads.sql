-- Every message with its payload as a JSON document, null if it is not readable.
-- DuckDB's parser also takes NaN, Infinity and trailing commas, so those are looked for outside the strings.
WITH texts AS (
    SELECT *, try(decode(payload)) AS body FROM record_messages
)
SELECT * EXCLUDE (body),
    CASE WHEN json_valid(body)
        AND regexp_matches(body, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN body
    END AS document
FROM texts
