SELECT *
FROM stored_predictions
WHERE sex = 'F' AND age BETWEEN 50 AND 69 AND chest_pain_type IN ('ASY', 'TA')
