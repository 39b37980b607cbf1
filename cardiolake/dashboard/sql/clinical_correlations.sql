WITH variables(place, name) AS (
    VALUES (1, 'age'), (2, 'resting_bp'), (3, 'cholesterol'), (4, 'max_hr'), (5, 'oldpeak'), (6, 'risk')
), wanted AS (
    SELECT a.name AS variable_a, b.name AS variable_b FROM variables AS a JOIN variables AS b ON a.place < b.place
), points AS (
    SELECT a.measure AS variable_a, b.measure AS variable_b, a.amount AS x, b.amount AS y
    FROM {{finite_measures}} AS a
    JOIN {{finite_measures}} AS b USING (prediction_id)
)
SELECT variable_a, variable_b, count(x) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM wanted
LEFT JOIN points USING (variable_a, variable_b)
GROUP BY variable_a, variable_b
