SELECT grouping(sex) = 1 AS all_sexes, grouping(age_band) = 1 AS all_ages,
    grouping(chest_pain_type) = 1 AS all_pain_types, sex, age_band, chest_pain_type,
    count(*) AS documents, count(*) FILTER (prediction_label = 'riesgo') AS alerts,
    avg(probability) FILTER (isfinite(probability)) AS mean_probability
FROM (SELECT *, (floor(age / 10) * 10)::BIGINT AS age_band FROM stored_predictions)
GROUP BY CUBE (sex, age_band, chest_pain_type)
HAVING count(*) > 0
