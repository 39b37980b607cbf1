WITH sent AS (
    SELECT field_name, decoded AS category, entries.device_id, received_at
    FROM {{payload_entries}} AS entries
    JOIN record_messages USING (topic_partition, topic_offset)
    JOIN {{record_layout}} USING (field_name)
    WHERE kind = 'string' AND decoded IS NOT NULL
), studied AS (
    FROM study_records
    UNPIVOT (category FOR field_name IN (sex, chest_pain_type, resting_ecg, exercise_angina, st_slope))
)
SELECT field_name, category, count(*) AS messages, count(DISTINCT device_id) AS devices,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM sent
ANTI JOIN studied USING (field_name, category)
GROUP BY ALL
