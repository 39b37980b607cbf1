WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY device_id ORDER BY sent_at) + INTERVAL 5 MINUTE AS opens
    FROM record_messages
    WHERE device_id IS NOT NULL AND sent_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY sent_at) AS session_no FROM marked
)
SELECT device_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS messages,
    count(DISTINCT payload) AS distinct_payloads
FROM numbered
GROUP BY device_id, session_no
