-- One row per readable message and top-level key, the last of a repeated key, with its decoded value as text.
WITH entries AS (
    SELECT topic_partition, topic_offset, device_id,
        unnest(json_keys(document)) AS field_name,
        unnest(json_type(document, '$.*')) AS json_kind,
        unnest(json_extract_string(document, '$.*')) AS sent,
        -- The parser prints a number anew, so its own spelling is read from a copy in which it is quoted.
        unnest(json_extract_string(
            regexp_replace(document, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g'), '$.*'
        )) AS spelled,
        generate_subscripts(json_keys(document), 1) AS entry_no
    FROM {{parsed_payloads}}
), judged AS (
    SELECT *,
        json_kind <> 'NULL' AND CASE kind
            WHEN 'int' THEN json_kind IN ('BIGINT', 'UBIGINT') AND try_cast(sent AS INTEGER) IS NOT NULL
            WHEN 'double' THEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(sent AS DOUBLE))
            ELSE true
        END IS NOT TRUE AS mistyped
    FROM entries
    LEFT JOIN {{record_layout}} USING (field_name)
    QUALIFY row_number() OVER (PARTITION BY topic_partition, topic_offset, field_name ORDER BY entry_no DESC) = 1
)
SELECT topic_partition, topic_offset, device_id, field_name, json_kind = 'NULL' AS is_null, mistyped,
    CASE WHEN NOT mistyped THEN if(json_kind IN ('ARRAY', 'OBJECT'), sent, spelled) END AS decoded
FROM judged
