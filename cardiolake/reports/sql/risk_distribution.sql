SELECT prediction_label, count(*) AS documents, count(*) / sum(count(*)) OVER () AS share
FROM stored_predictions
GROUP BY prediction_label
