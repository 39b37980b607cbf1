SELECT time_bucket(INTERVAL 5 MINUTE, scored_at) - to_minutes(5 * back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS documents, count(*) FILTER (prediction_label = 'riesgo') AS alerts, alerts / count(*) AS alert_rate
FROM (SELECT *, unnest(range(12)) AS back FROM stored_predictions WHERE scored_at IS NOT NULL)
GROUP BY window_start
