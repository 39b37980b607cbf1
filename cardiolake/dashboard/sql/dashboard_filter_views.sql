WITH viewed AS (
    SELECT view_no, stored_predictions.*
    FROM stored_predictions
    JOIN (VALUES (1), (2), (3)) AS views(view_no) ON CASE view_no
        WHEN 1 THEN sex = 'F'
        WHEN 2 THEN age BETWEEN 50 AND 69
        ELSE sex = 'M' AND age >= 60 AND chest_pain_type IN ('ASY', 'TA')
    END
    WHERE prediction_label IN ('riesgo', 'sin_riesgo')
), correlated AS (
    SELECT view_no, item, corr(measured, (prediction_label = 'riesgo')::INTEGER) AS amount
    FROM viewed UNPIVOT (measured FOR item IN (age, cholesterol, max_hr))
    GROUP BY ALL
)
SELECT view_no, 'distribution' AS dataset, 'all' AS item, prediction_label AS series, count(*)::DOUBLE AS amount
FROM viewed
GROUP BY ALL
UNION ALL
SELECT view_no, 'timeline', scored_at::DATE::VARCHAR, prediction_label, count(*)
FROM viewed
WHERE scored_at IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT view_no, 'correlation', item, 'riesgo', if(isfinite(amount), amount, NULL)
FROM (SELECT view_no, unnest(['age', 'cholesterol', 'max_hr']) AS item FROM (VALUES (1), (2), (3)) AS views(view_no))
LEFT JOIN correlated USING (view_no, item)
UNION ALL
SELECT view_no, 'alerts', prediction_id::VARCHAR, 'riesgo', probability
FROM viewed
WHERE prediction_label = 'riesgo'
QUALIFY row_number() OVER (PARTITION BY view_no ORDER BY scored_at DESC NULLS LAST, prediction_id) <= 20
