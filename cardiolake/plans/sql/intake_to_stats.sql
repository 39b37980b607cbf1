WITH scored AS (
    SELECT sex, heart_disease, if(heart_disease = 1, 'riesgo', 'sin_riesgo') AS prediction_label
    FROM {{publish_intake_records}}
), sex_counts AS (
    SELECT sex, prediction_label, count(*) AS documents FROM scored WHERE sex <> '' GROUP BY ALL
)
SELECT count(*) AS total_patients,
    count(*) FILTER (prediction_label = 'riesgo') AS high_risk,
    count(*) FILTER (prediction_label = 'sin_riesgo') AS low_risk,
    coalesce(round(avg(heart_disease), 4), 0) AS mean_probability,
    (SELECT coalesce(list(sex_counts ORDER BY sex, prediction_label), []) FROM sex_counts) AS by_sex
FROM scored
