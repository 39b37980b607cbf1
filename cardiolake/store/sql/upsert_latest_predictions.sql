SELECT *, min(scored_at) OVER same_record AS first_scored_at, count(*) OVER same_record AS times_scored
FROM stored_predictions
WINDOW same_record AS (PARTITION BY
    age, sex, chest_pain_type, resting_bp, cholesterol, fasting_bs, resting_ecg, max_hr, exercise_angina,
    oldpeak, st_slope, heart_disease
)
QUALIFY row_number() OVER (same_record ORDER BY scored_at DESC NULLS LAST, prediction_id) = 1
