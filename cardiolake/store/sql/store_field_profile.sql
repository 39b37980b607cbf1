WITH numbers AS (
    SELECT field_name, CASE WHEN isfinite(stored) THEN stored END AS number, true AS seen
    FROM (
        SELECT COLUMNS([
            'age', 'resting_bp', 'cholesterol', 'fasting_bs', 'max_hr', 'oldpeak', 'heart_disease', 'probability'
        ])::DOUBLE
        FROM stored_predictions
    )
    UNPIVOT INCLUDE NULLS (stored FOR field_name IN (COLUMNS(*)))
), texts AS (
    SELECT field_name, text, true AS seen
    FROM stored_predictions
    UNPIVOT INCLUDE NULLS (
        text FOR field_name IN (sex, chest_pain_type, resting_ecg, exercise_angina, st_slope, prediction_label)
    )
), profiled AS (
    SELECT field_name FROM {{record_layout}} UNION ALL VALUES ('prediction_label'), ('probability')
)
SELECT field_name,
    count(seen) - count(number) - count(text) AS null_values,
    count(number) + count(text) AS filled_values,
    count(*) FILTER (number = 0 OR text = '') AS placeholder_values,
    count(DISTINCT number) + count(DISTINCT text) AS distinct_values,
    min(number) AS min_value, max(number) AS max_value, max(length(text))::INTEGER AS max_length
FROM (FROM numbers UNION ALL BY NAME FROM texts UNION ALL BY NAME FROM profiled)
GROUP BY field_name
