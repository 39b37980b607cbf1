SELECT sex, prediction_label, count(*) AS documents,
    count(*) FILTER (isfinite(probability)) AS with_probability,
    avg(probability) FILTER (isfinite(probability)) AS mean_probability
FROM stored_predictions
GROUP BY ALL
