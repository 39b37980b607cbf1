WITH points AS (
    SELECT *, max(fp) OVER () - fp AS tn, max(tp) OVER () - tp AS fn FROM {{roc_curve}}
)
SELECT target_percent, threshold, tp, tn, fp, fn, recall, "precision"
FROM unnest([80, 90, 95, 99]) AS targets(target_percent)
JOIN points ON tp + fn > 0 AND 100 * tp >= target_percent * (tp + fn)
QUALIFY row_number() OVER (PARTITION BY target_percent ORDER BY threshold DESC) = 1
