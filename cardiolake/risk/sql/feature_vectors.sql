WITH vocabulary AS (
    SELECT field_name, list(category ORDER BY category_no) AS slots FROM {{category_index}} GROUP BY field_name
), chosen AS (
    SELECT prediction_id, field_no, len(slots) AS width, coalesce(list_position(slots, category), len(slots)) AS slot
    FROM (
        FROM stored_predictions
        UNPIVOT INCLUDE NULLS
            (category FOR field_name IN (sex, chest_pain_type, resting_ecg, exercise_angina, st_slope))
    )
    JOIN vocabulary USING (field_name)
    JOIN {{record_layout}} USING (field_name)
), one_hot AS (
    SELECT prediction_id, flatten(list([(n = slot)::DOUBLE FOR n IN range(1, width + 1)] ORDER BY field_no)) AS blocks
    FROM chosen
    GROUP BY prediction_id
)
SELECT prediction_id,
    [coalesce(number, 'NaN'::DOUBLE) FOR number IN [age, resting_bp, cholesterol, fasting_bs, max_hr, oldpeak]]
        || blocks AS features
FROM stored_predictions
JOIN one_hot USING (prediction_id)
