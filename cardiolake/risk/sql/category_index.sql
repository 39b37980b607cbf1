WITH found AS (
    SELECT field_name, category, record_id
    FROM study_records
    UNPIVOT INCLUDE NULLS (category FOR field_name IN (sex, chest_pain_type, resting_ecg, exercise_angina, st_slope))
    UNION ALL
    SELECT field_name, NULL, NULL FROM {{record_layout}} WHERE kind = 'string'
)
SELECT field_name, (row_number() OVER commonest_first - 1)::INTEGER AS category_no, category, records
FROM (SELECT field_name, category, count(record_id) AS records FROM found GROUP BY ALL)
WINDOW commonest_first AS (PARTITION BY field_name ORDER BY category IS NULL, records DESC, category)
