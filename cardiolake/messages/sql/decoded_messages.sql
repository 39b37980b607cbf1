-- Every message with its twelve decoded fields.
WITH records AS (
    SELECT topic_partition, topic_offset, bool_or(mistyped) AS mistyped,
        (max(decoded) FILTER (field_name = 'age'))::INTEGER AS age,
        (max(decoded) FILTER (field_name = 'sex')) AS sex,
        (max(decoded) FILTER (field_name = 'chest_pain_type')) AS chest_pain_type,
        (max(decoded) FILTER (field_name = 'resting_bp'))::INTEGER AS resting_bp,
        (max(decoded) FILTER (field_name = 'cholesterol'))::INTEGER AS cholesterol,
        (max(decoded) FILTER (field_name = 'fasting_bs'))::INTEGER AS fasting_bs,
        (max(decoded) FILTER (field_name = 'resting_ecg')) AS resting_ecg,
        (max(decoded) FILTER (field_name = 'max_hr'))::INTEGER AS max_hr,
        (max(decoded) FILTER (field_name = 'exercise_angina')) AS exercise_angina,
        (max(decoded) FILTER (field_name = 'oldpeak'))::DOUBLE AS oldpeak,
        (max(decoded) FILTER (field_name = 'st_slope')) AS st_slope,
        (max(decoded) FILTER (field_name = 'heart_disease'))::INTEGER AS heart_disease
    FROM {{payload_entries}}
    GROUP BY topic_partition, topic_offset
)
SELECT *, document IS NOT NULL AS readable
FROM {{parsed_payloads}}
LEFT JOIN records USING (topic_partition, topic_offset)
