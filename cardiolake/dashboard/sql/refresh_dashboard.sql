WITH labelled AS (
    FROM stored_predictions WHERE prediction_label IN ('riesgo', 'sin_riesgo')
)
SELECT 'distribution' AS dataset, 'all' AS item, prediction_label AS series, count(*)::DOUBLE AS amount
FROM labelled
GROUP BY prediction_label
UNION ALL
SELECT 'timeline', scored_at::DATE::VARCHAR, prediction_label, count(*)
FROM labelled
WHERE scored_at IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'correlation', variable_a, 'riesgo', correlation
FROM {{clinical_correlations}}
WHERE variable_a IN ('age', 'cholesterol', 'max_hr') AND variable_b = 'risk'
UNION ALL
SELECT 'alerts', prediction_id::VARCHAR, 'riesgo', probability
FROM labelled
WHERE prediction_label = 'riesgo'
QUALIFY row_number() OVER (ORDER BY scored_at DESC NULLS LAST, prediction_id) <= 20
