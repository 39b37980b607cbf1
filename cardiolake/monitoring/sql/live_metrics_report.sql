WITH ranked AS (
    SELECT cell, heart_disease, score, CASE WHEN heart_disease = 0 THEN score END AS rival,
        (count(rival) OVER (ORDER BY score) - count(rival) OVER (PARTITION BY score) / 2)
            / nullif(count(rival) OVER (), 0) AS share_beaten
    FROM {{judged_documents}}
), counted AS (
    SELECT count(*) AS total,
        count(*) FILTER (cell = 'tp') AS tp, count(*) FILTER (cell = 'tn') AS tn,
        count(*) FILTER (cell = 'fp') AS fp, count(*) FILTER (cell = 'fn') AS fn,
        avg(share_beaten) FILTER (heart_disease = 1 AND score IS NOT NULL) AS area
    FROM ranked
)
SELECT coalesce(round((tp + tn) / nullif(total, 0), 4), 0) AS accuracy,
    coalesce(round(tp / nullif(tp + fp, 0), 4), 0) AS "precision",
    coalesce(round(tp / nullif(tp + fn, 0), 4), 0) AS recall,
    coalesce(round(2 * tp / nullif(2 * tp + fp + fn, 0), 4), 0) AS f1,
    round(area, 4) AS auc_roc, struct_pack(tp, tn, fp, fn) AS confusion_matrix, total
FROM counted
