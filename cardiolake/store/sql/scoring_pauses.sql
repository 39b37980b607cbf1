SELECT lag(scored_at) OVER (ORDER BY scored_at) AS paused_at,
    scored_at AS resumed_at,
    (epoch_us(scored_at) - epoch_us(paused_at)) / 1e6 AS pause_seconds,
    count(*) AS catchup_documents,
    count(*) FILTER (prediction_label = 'riesgo') AS catchup_alerts
FROM stored_predictions
WHERE scored_at IS NOT NULL
GROUP BY scored_at
QUALIFY pause_seconds > 300
