WITH records AS (
    -- The study's rows are those without a week.
    SELECT date_trunc('week', scored_at)::DATE AS week_start, * FROM stored_predictions WHERE scored_at IS NOT NULL
    UNION ALL BY NAME
    FROM study_records
), numbers AS (
    SELECT week_start, feature, CASE WHEN isfinite(stored) THEN stored END AS amount
    FROM (
        SELECT week_start, COLUMNS(['age', 'resting_bp', 'cholesterol', 'fasting_bs', 'max_hr', 'oldpeak'])::DOUBLE
        FROM records
    )
    UNPIVOT INCLUDE NULLS (stored FOR feature IN (age, resting_bp, cholesterol, fasting_bs, max_hr, oldpeak))
), categories AS (
    SELECT week_start, feature, category
    FROM records
    UNPIVOT INCLUDE NULLS (category FOR feature IN (sex, chest_pain_type, resting_ecg, exercise_angina, st_slope))
), ranked AS (
    SELECT feature, amount, count(*) OVER (PARTITION BY feature ORDER BY amount) AS at_or_below,
        count(*) OVER (PARTITION BY feature) AS total
    FROM numbers
    WHERE week_start IS NULL AND amount IS NOT NULL
), deciles AS (
    SELECT feature, list(cut) AS cuts
    FROM (
        SELECT feature, min(amount) AS cut
        FROM ranked
        JOIN range(1, 10) AS tenths(k) ON 10 * at_or_below >= k * total
        GROUP BY feature, k
    )
    GROUP BY feature
), binned AS (
    SELECT week_start, feature,
        CASE WHEN amount IS NOT NULL THEN len([cut FOR cut IN coalesce(cuts, []) IF cut < amount])::VARCHAR END AS bin
    FROM numbers
    LEFT JOIN deciles USING (feature)
    UNION ALL
    SELECT week_start, feature,
        CASE WHEN bool_or(week_start IS NULL) OVER (PARTITION BY feature, category) THEN category END
    FROM categories
), shares AS (
    SELECT week_start, feature, bin, (sum(count(*)) OVER (PARTITION BY week_start, feature))::BIGINT AS documents,
        count(*) / documents AS share
    FROM binned
    GROUP BY week_start, feature, bin
), compared AS (
    SELECT weeks.*, greatest(scored.share, 0.0001) AS a, greatest(studied.share, 0.0001) AS b
    FROM (SELECT DISTINCT week_start, feature, documents FROM shares WHERE week_start IS NOT NULL) AS weeks
    JOIN (SELECT DISTINCT feature, bin FROM shares) AS bins USING (feature)
    LEFT JOIN shares AS scored
        ON scored.week_start = weeks.week_start AND scored.feature = bins.feature
        AND scored.bin IS NOT DISTINCT FROM bins.bin
    LEFT JOIN shares AS studied
        ON studied.week_start IS NULL AND studied.feature = bins.feature AND studied.bin IS NOT DISTINCT FROM bins.bin
)
SELECT week_start, feature, documents, sum((a - b) * ln(a / b)) AS psi
FROM compared
GROUP BY ALL
