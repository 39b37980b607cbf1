WITH asked AS (
    SELECT *,
        CASE WHEN endpoint = '/risk-summary' OR risk_arg = 'alto' THEN 'riesgo'
            WHEN risk_arg = 'bajo' THEN 'sin_riesgo' END AS wanted_label,
        CASE WHEN endpoint <> '/risk-summary' THEN upper(nullif(sex_arg, '')) END AS wanted_sex
    FROM {{limited_requests}}
    WHERE page_limit IS NOT NULL
), shown AS (
    SELECT request_id, requested_at,
        unnest(arg_min(prediction_id, (-epoch_us(scored_at), prediction_id), 1000)[:page_limit]) AS prediction_id
    FROM asked
    JOIN stored_predictions ON scored_at <= requested_at
    WHERE (wanted_label IS NULL OR prediction_label = wanted_label) AND (wanted_sex IS NULL OR sex = wanted_sex)
    GROUP BY request_id, requested_at, page_limit
)
SELECT prediction_id, scored_at, count(request_id) AS times_shown,
    first(request_id ORDER BY requested_at, request_id) AS first_request_id,
    epoch_us(min(requested_at)) - epoch_us(scored_at) AS wait_us
FROM stored_predictions
LEFT JOIN shown USING (prediction_id)
WHERE prediction_label = 'riesgo' AND scored_at IS NOT NULL
GROUP BY prediction_id, scored_at
