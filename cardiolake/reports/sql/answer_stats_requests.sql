WITH seen AS (
    FROM (SELECT DISTINCT request_id, requested_at FROM report_requests WHERE endpoint = '/stats')
    LEFT JOIN stored_predictions ON scored_at <= requested_at
), totals AS (
    SELECT request_id, count(prediction_id) AS total_patients,
        count(*) FILTER (prediction_label = 'riesgo') AS high_risk,
        count(*) FILTER (prediction_label = 'sin_riesgo') AS low_risk,
        coalesce(round((avg(probability) FILTER (isfinite(probability)))::DECIMAL(30, 12), 4), 0)::DOUBLE
            AS mean_probability
    FROM seen
    GROUP BY request_id
), splits AS (
    SELECT request_id, list(struct_pack(sex, prediction_label, documents) ORDER BY sex, prediction_label) AS by_sex
    FROM (
        SELECT request_id, sex, prediction_label, count(*) AS documents
        FROM seen
        WHERE sex <> '' AND prediction_label <> ''
        GROUP BY ALL
    )
    GROUP BY request_id
)
SELECT totals.*, coalesce(by_sex, []) AS by_sex
FROM totals
LEFT JOIN splits USING (request_id)
