SELECT date_trunc('hour', scored_at) AS hour_start, prediction_label, count(*) AS documents,
    avg(probability) FILTER (isfinite(probability)) AS mean_probability
FROM stored_predictions
WHERE scored_at IS NOT NULL AND prediction_label IS NOT NULL
GROUP BY ALL
