WITH accepted AS (
    SELECT *
    FROM {{checked_cells}}
    QUALIFY NOT bool_or(failed) OVER (PARTITION BY file_id, line_no)
)
SELECT file_id, line_no,
    (max(cell) FILTER (field_name = 'age'))::INTEGER AS age,
    (max(cell) FILTER (field_name = 'sex')) AS sex,
    (max(cell) FILTER (field_name = 'chest_pain_type')) AS chest_pain_type,
    (max(cell) FILTER (field_name = 'resting_bp'))::INTEGER AS resting_bp,
    (max(cell) FILTER (field_name = 'cholesterol'))::INTEGER AS cholesterol,
    (max(cell) FILTER (field_name = 'fasting_bs'))::INTEGER AS fasting_bs,
    (max(cell) FILTER (field_name = 'resting_ecg')) AS resting_ecg,
    (max(cell) FILTER (field_name = 'max_hr'))::INTEGER AS max_hr,
    (max(cell) FILTER (field_name = 'exercise_angina')) AS exercise_angina,
    (max(cell) FILTER (field_name = 'oldpeak'))::DOUBLE AS oldpeak,
    (max(cell) FILTER (field_name = 'st_slope')) AS st_slope,
    (max(cell) FILTER (field_name = 'heart_disease'))::INTEGER AS heart_disease
FROM accepted
GROUP BY file_id, line_no
