SELECT prediction_id, (row_number() OVER (ORDER BY scored_at DESC NULLS LAST, prediction_id))::INTEGER AS alert_rank,
    age, sex, chest_pain_type, resting_bp, cholesterol, fasting_bs, resting_ecg, max_hr, exercise_angina,
    oldpeak, st_slope, heart_disease, probability, scored_at
FROM stored_predictions
WHERE prediction_label = 'riesgo'
QUALIFY alert_rank <= 100
