SELECT least(floor(10 * probability), 9)::INTEGER AS bin_no, count(*) AS documents,
    count(*) FILTER (heart_disease = 1) AS diseased, avg(probability) AS mean_probability,
    avg(heart_disease) AS disease_rate, avg(pow(probability - heart_disease, 2)) AS brier_score
FROM stored_predictions
WHERE heart_disease IN (0, 1) AND probability BETWEEN 0 AND 1
GROUP BY bin_no
