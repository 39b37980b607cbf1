SELECT (row_number() OVER (ORDER BY scored_at DESC NULLS LAST, prediction_id))::INTEGER AS list_rank, id,
    age, sex, chest_pain_type, resting_bp, cholesterol, fasting_bs, resting_ecg, max_hr, exercise_angina,
    oldpeak, st_slope, heart_disease, prediction_label, probability, scored_at_iso,
    least(count(*) OVER (), 100)::INTEGER AS total
FROM {{client_documents}}
QUALIFY list_rank <= 100
