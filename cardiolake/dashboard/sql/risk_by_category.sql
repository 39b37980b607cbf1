SELECT field_name, category,
    count(*) FILTER (prediction_label = 'riesgo') AS high_risk,
    count(*) FILTER (prediction_label = 'sin_riesgo') AS low_risk,
    count(*) - high_risk - low_risk AS other_label,
    high_risk / nullif(high_risk + low_risk, 0) AS high_risk_share
FROM stored_predictions
UNPIVOT (category FOR field_name IN (sex, chest_pain_type, resting_ecg, exercise_angina, st_slope))
WHERE category <> ''
GROUP BY field_name, category
