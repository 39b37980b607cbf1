SELECT device_id, count(*) OVER device AS messages,
    count(*) FILTER (NOT readable) OVER device AS unreadable,
    count(*) FILTER (heart_disease = 1) OVER device AS alerts,
    received_at AS last_received_at, sent_at AS last_sent_at,
    topic_partition AS last_partition, topic_offset AS last_offset
FROM {{decoded_messages}}
WHERE device_id IS NOT NULL
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (device ORDER BY received_at DESC, topic_partition DESC, topic_offset DESC) = 1
