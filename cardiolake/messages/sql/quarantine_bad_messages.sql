WITH found AS (
    SELECT topic_partition, topic_offset, bool_or(mistyped) AS mistyped,
        list(field_name) FILTER (decoded IS NOT NULL) AS filled
    FROM {{payload_entries}}
    GROUP BY ALL
), known AS (
    SELECT list(field_name ORDER BY field_no) AS names FROM {{record_layout}}
)
SELECT topic_partition, topic_offset, device_id,
    CASE WHEN document IS NULL THEN 'unreadable' WHEN mistyped THEN 'mistyped' ELSE 'incomplete' END AS reason,
    [name FOR name IN names IF NOT list_contains(coalesce(filled, []), name)] AS bad_fields,
    octet_length(payload) AS payload_bytes
FROM {{parsed_payloads}}
LEFT JOIN found USING (topic_partition, topic_offset), known
WHERE len(bad_fields) > 0
