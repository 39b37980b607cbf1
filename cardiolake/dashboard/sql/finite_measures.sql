-- One row per document and finite value of a clinical measure, or of risk as 1 or 0.
SELECT prediction_id, prediction_label, measure, amount
FROM (
    SELECT prediction_id, prediction_label,
        COLUMNS(['age', 'resting_bp', 'cholesterol', 'max_hr', 'oldpeak'])::DOUBLE,
        CASE prediction_label WHEN 'riesgo' THEN 1 WHEN 'sin_riesgo' THEN 0 END::DOUBLE AS risk
    FROM stored_predictions
)
UNPIVOT (amount FOR measure IN (age, resting_bp, cholesterol, max_hr, oldpeak, risk))
WHERE isfinite(amount)
