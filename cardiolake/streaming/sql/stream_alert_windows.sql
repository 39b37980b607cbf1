SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS messages, count(*) FILTER (heart_disease = 1) AS alerts
FROM {{decoded_messages}}
WHERE sent_at >= received_at - INTERVAL 10 MINUTE
GROUP BY window_start
