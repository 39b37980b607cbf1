SELECT topic_partition, count(*) AS documents, count(DISTINCT topic_offset) AS distinct_offsets,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset, count(*) FILTER (heart_disease = 1) AS alerts
FROM {{decoded_messages}}
GROUP BY topic_partition
