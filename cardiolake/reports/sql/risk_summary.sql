WITH newest AS (
    SELECT (row_number() OVER (ORDER BY scored_at DESC NULLS LAST, prediction_id))::INTEGER AS list_rank, id,
        age, sex, chest_pain_type, resting_bp, cholesterol, fasting_bs, resting_ecg, max_hr, exercise_angina,
        oldpeak, st_slope, heart_disease, prediction_label, probability, scored_at_iso
    FROM {{client_documents}}
    WHERE prediction_label = 'riesgo'
    QUALIFY list_rank <= 20
)
SELECT count(*)::INTEGER AS active_alerts,
    round(avg(age)::DECIMAL(30, 10), 2)::DOUBLE AS mean_age,
    round(avg(resting_bp)::DECIMAL(30, 10), 2)::DOUBLE AS mean_resting_bp,
    round(avg(cholesterol)::DECIMAL(30, 10), 2)::DOUBLE AS mean_cholesterol,
    round(avg(max_hr)::DECIMAL(30, 10), 2)::DOUBLE AS mean_max_hr,
    round((avg(oldpeak) FILTER (isfinite(oldpeak)))::DECIMAL(30, 10), 2)::DOUBLE AS mean_oldpeak,
    coalesce(list(newest ORDER BY list_rank), []) AS alerts,
    (SELECT arg_max(scored_at_iso, scored_at) FROM {{client_documents}}) AS last_processed
FROM newest
