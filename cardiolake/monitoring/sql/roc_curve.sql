SELECT DISTINCT score AS threshold,
    count(*) FILTER (heart_disease = 1) OVER (ORDER BY score DESC) AS tp,
    count(*) FILTER (heart_disease = 0) OVER (ORDER BY score DESC) AS fp,
    tp / nullif(count(*) FILTER (heart_disease = 1) OVER (), 0) AS recall,
    fp / nullif(count(*) FILTER (heart_disease = 0) OVER (), 0) AS false_positive_rate,
    tp / (tp + fp) AS "precision"
FROM {{judged_documents}}
WHERE score IS NOT NULL
