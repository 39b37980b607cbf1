WITH ranked AS (
    SELECT scored_at::DATE AS scored_day, cell, heart_disease, score,
        CASE WHEN heart_disease = 0 THEN score END AS rival,
        (count(rival) OVER (PARTITION BY scored_day ORDER BY score)
            - count(rival) OVER (PARTITION BY scored_day, score) / 2)
            / nullif(count(rival) OVER (PARTITION BY scored_day), 0) AS share_beaten
    FROM {{judged_documents}}
    WHERE scored_at IS NOT NULL
)
SELECT scored_day, count(*) AS total,
    count(*) FILTER (cell = 'tp') AS tp, count(*) FILTER (cell = 'tn') AS tn,
    count(*) FILTER (cell = 'fp') AS fp, count(*) FILTER (cell = 'fn') AS fn,
    coalesce((tp + tn) / nullif(total, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    avg(share_beaten) FILTER (heart_disease = 1 AND score IS NOT NULL) AS auc_roc
FROM ranked
GROUP BY scored_day
