SELECT min(prediction_id) AS prediction_id, * EXCLUDE (prediction_id), scored_at::DATE AS scored_day, count(*) AS copies
FROM stored_predictions
GROUP BY ALL
