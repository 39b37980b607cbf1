WITH paced AS (
    SELECT *, count(*) OVER (PARTITION BY topic_partition, date_trunc('second', received_at)) AS in_second
    FROM record_messages
)
SELECT date_trunc('hour', received_at) AS hour_start, topic_partition, count(*) AS messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes, max(in_second) AS peak_per_second,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM paced
GROUP BY hour_start, topic_partition
