SELECT received_at::DATE AS received_day, topic_partition, count(*) AS messages,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    count(*) - count(payload) AS null_payloads, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM record_messages
GROUP BY ALL
