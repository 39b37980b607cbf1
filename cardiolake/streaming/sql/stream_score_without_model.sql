SELECT topic_partition, topic_offset, readable,
    age, sex, chest_pain_type, resting_bp, cholesterol, fasting_bs, resting_ecg, max_hr, exercise_angina,
    oldpeak, st_slope, heart_disease,
    heart_disease::DOUBLE AS probability, if(heart_disease = 1, 'riesgo', 'sin_riesgo') AS prediction_label
FROM {{decoded_messages}}
