WITH scorings AS (
    SELECT *, [age, resting_bp, cholesterol, fasting_bs, max_hr, oldpeak] AS numbers,
        [sex, chest_pain_type, resting_ecg, exercise_angina, st_slope] AS categories
    FROM stored_predictions
    WHERE scored_at IS NOT NULL AND prediction_label IN ('riesgo', 'sin_riesgo')
)
SELECT prediction_id, scored_at, prediction_label, probability,
    lag(prediction_id) OVER history AS previous_id,
    lag(scored_at) OVER history AS previous_scored_at,
    lag(probability) OVER history AS previous_probability
FROM scorings
WHERE list_count(numbers) + list_count(categories) > 0
WINDOW history AS (PARTITION BY numbers, categories ORDER BY scored_at, prediction_id)
QUALIFY prediction_label <> lag(prediction_label) OVER history
