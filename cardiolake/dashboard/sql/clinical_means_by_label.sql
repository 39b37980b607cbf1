WITH wanted AS (
    FROM unnest(['riesgo', 'sin_riesgo']) AS risk_labels(prediction_label),
        unnest(['age', 'resting_bp', 'cholesterol', 'max_hr', 'oldpeak']) AS measures(measure)
)
SELECT prediction_label, measure, count(amount) AS value_count, avg(amount) AS mean_value,
    median(amount) AS median_value, stddev_samp(amount) AS stddev_value
FROM wanted
LEFT JOIN {{finite_measures}} USING (prediction_label, measure)
GROUP BY ALL
