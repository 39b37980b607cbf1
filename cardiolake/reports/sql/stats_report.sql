WITH by_label AS (
    SELECT prediction_label, count(*) AS documents
    FROM stored_predictions
    WHERE prediction_label IS NOT NULL
    GROUP BY ALL
), sex_counts AS (
    SELECT sex, prediction_label, count(*) AS documents
    FROM stored_predictions
    WHERE sex <> '' AND prediction_label <> ''
    GROUP BY ALL
)
SELECT count(*) AS total_patients,
    (SELECT coalesce(list(by_label ORDER BY prediction_label), []) FROM by_label) AS risk_distribution,
    coalesce(round((avg(probability) FILTER (isfinite(probability)))::DECIMAL(30, 12), 4), 0)::DOUBLE
        AS mean_probability,
    (SELECT coalesce(list(sex_counts ORDER BY sex, prediction_label), []) FROM sex_counts) AS by_sex
FROM stored_predictions
