WITH charts(x_field, x_width, y_field, y_width) AS (
    VALUES ('age', 5, 'cholesterol', 20), ('age', 5, 'max_hr', 10), ('cholesterol', 20, 'max_hr', 10)
)
SELECT x_field, y_field,
    (floor(x.amount / x_width) * x_width)::BIGINT AS x_from,
    (floor(y.amount / y_width) * y_width)::BIGINT AS y_from,
    count(*) AS documents, count(*) FILTER (x.prediction_label = 'riesgo') AS alerts
FROM charts
JOIN {{finite_measures}} AS x ON x.measure = x_field
JOIN {{finite_measures}} AS y ON y.measure = y_field AND y.prediction_id = x.prediction_id
GROUP BY ALL
