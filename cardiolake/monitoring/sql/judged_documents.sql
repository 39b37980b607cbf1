-- The documents with a known outcome, each with its cell of the confusion matrix and its finite probability.
SELECT *, CASE WHEN isfinite(probability) THEN probability END AS score,
    CASE WHEN prediction_label = 'riesgo'
        THEN if(heart_disease = 1, 'tp', 'fp')
        ELSE if(heart_disease = 1, 'fn', 'tn')
    END AS cell
FROM stored_predictions
WHERE heart_disease IN (0, 1)
