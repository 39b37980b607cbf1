SELECT field_name, field_no IS NOT NULL AS declared,
    count(topic_offset) AS present,
    (SELECT count(document) FROM {{parsed_payloads}}) - count(topic_offset) AS absent,
    count(*) FILTER (is_null) AS null_values,
    count(*) FILTER (mistyped) AS mistyped,
    count(DISTINCT device_id) AS devices
FROM {{payload_entries}}
FULL JOIN {{record_layout}} USING (field_name)
GROUP BY field_name, field_no
