SELECT dimension, subgroup, count(*) AS total,
    count(*) FILTER (cell = 'tp') AS tp, count(*) FILTER (cell = 'tn') AS tn,
    count(*) FILTER (cell = 'fp') AS fp, count(*) FILTER (cell = 'fn') AS fn,
    coalesce((tp + tn) / nullif(total, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT *, (floor(age / 10) * 10)::BIGINT::VARCHAR AS age_band FROM {{judged_documents}})
UNPIVOT INCLUDE NULLS (subgroup FOR dimension IN (sex, age_band, chest_pain_type))
GROUP BY dimension, subgroup
