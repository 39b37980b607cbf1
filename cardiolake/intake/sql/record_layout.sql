-- The twelve fields in record order: name, type, CSV header name, value when a file lacks the column.
SELECT *
FROM (VALUES
    (1, 'age', 'int', 'Age', '0'),
    (2, 'sex', 'string', 'Sex', ''),
    (3, 'chest_pain_type', 'string', 'ChestPainType', ''),
    (4, 'resting_bp', 'int', 'RestingBP', '0'),
    (5, 'cholesterol', 'int', 'Cholesterol', '0'),
    (6, 'fasting_bs', 'int', 'FastingBS', '0'),
    (7, 'resting_ecg', 'string', 'RestingECG', ''),
    (8, 'max_hr', 'int', 'MaxHR', '0'),
    (9, 'exercise_angina', 'string', 'ExerciseAngina', ''),
    (10, 'oldpeak', 'double', 'Oldpeak', '0'),
    (11, 'st_slope', 'string', 'ST_Slope', ''),
    (12, 'heart_disease', 'int', 'HeartDisease', '-1')
) AS layout(field_no, field_name, kind, source_name, fallback)
