WITH asked AS (
    SELECT *, CASE risk_arg WHEN 'alto' THEN 'riesgo' WHEN 'bajo' THEN 'sin_riesgo' END AS wanted_label,
        upper(nullif(sex_arg, '')) AS wanted_sex
    FROM {{limited_requests}}
    WHERE endpoint IN ('/patients', '/predictions')
), visible AS (
    SELECT request_id, arg_min(prediction_id, (-epoch_us(scored_at), prediction_id), 1000) AS ids
    FROM asked
    JOIN stored_predictions ON scored_at <= requested_at
    WHERE (wanted_label IS NULL OR prediction_label = wanted_label) AND (wanted_sex IS NULL OR sex = wanted_sex)
    GROUP BY request_id
), pages AS (
    SELECT request_id, endpoint, page_limit,
        CASE WHEN page_limit IS NOT NULL THEN coalesce(ids, [])[:page_limit] END AS prediction_ids
    FROM asked
    LEFT JOIN visible USING (request_id)
)
SELECT request_id, endpoint, page_limit, len(prediction_ids)::INTEGER AS total, prediction_ids
FROM pages
