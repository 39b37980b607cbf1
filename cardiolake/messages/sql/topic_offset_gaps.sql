SELECT topic_partition,
    lag(topic_offset) OVER by_offset + 1 AS first_missing,
    topic_offset - 1 AS last_missing,
    topic_offset - first_missing AS missing_messages,
    lag(received_at) OVER by_offset AS received_before,
    received_at AS received_after
FROM record_messages
WINDOW by_offset AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_messages > 0
