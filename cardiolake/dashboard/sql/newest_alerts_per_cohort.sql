SELECT prediction_id, sex, age_band, chest_pain_type,
    (row_number() OVER (cohort ORDER BY scored_at DESC NULLS LAST, prediction_id))::INTEGER AS alert_rank,
    count(*) OVER cohort AS cohort_alerts, probability, scored_at
FROM (SELECT *, (floor(age / 10) * 10)::BIGINT AS age_band FROM stored_predictions)
WHERE prediction_label = 'riesgo'
WINDOW cohort AS (PARTITION BY sex, age_band, chest_pain_type)
QUALIFY alert_rank <= 20
