WITH asked AS (
    SELECT request_id, requested_at, page_limit,
        (SELECT max(scored_at) FROM stored_predictions WHERE scored_at <= requested_at) AS last_processed
    FROM {{limited_requests}}
    WHERE endpoint = '/risk-summary' AND page_limit IS NOT NULL
), shown AS (
    SELECT request_id, prediction_id, age, resting_bp, cholesterol, max_hr, oldpeak
    FROM asked
    JOIN stored_predictions ON scored_at <= requested_at AND prediction_label = 'riesgo'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY scored_at DESC, prediction_id) <= page_limit
)
SELECT request_id, count(prediction_id)::INTEGER AS active_alerts,
    round(avg(age)::DECIMAL(30, 10), 2)::DOUBLE AS mean_age,
    round(avg(resting_bp)::DECIMAL(30, 10), 2)::DOUBLE AS mean_resting_bp,
    round(avg(cholesterol)::DECIMAL(30, 10), 2)::DOUBLE AS mean_cholesterol,
    round(avg(max_hr)::DECIMAL(30, 10), 2)::DOUBLE AS mean_max_hr,
    round((avg(oldpeak) FILTER (isfinite(oldpeak)))::DECIMAL(30, 10), 2)::DOUBLE AS mean_oldpeak,
    last_processed
FROM asked
LEFT JOIN shown USING (request_id)
GROUP BY request_id, last_processed
