WITH cases AS (
    SELECT *, count(*) OVER same_record AS times_missed
    FROM stored_predictions
    WHERE heart_disease = 1 AND prediction_label = 'sin_riesgo' AND probability BETWEEN 0 AND 1
    WINDOW same_record AS (PARTITION BY
        age, sex, chest_pain_type, resting_bp, cholesterol, fasting_bs, resting_ecg, max_hr, exercise_angina,
        oldpeak, st_slope
    )
    QUALIFY row_number() OVER (same_record ORDER BY probability, prediction_id) = 1
)
SELECT prediction_id, (row_number() OVER (ORDER BY probability, prediction_id))::INTEGER AS miss_rank, times_missed,
    age, sex, chest_pain_type, resting_bp, cholesterol, fasting_bs, resting_ecg, max_hr, exercise_angina,
    oldpeak, st_slope, probability, scored_at
FROM cases
QUALIFY miss_rank <= 100
