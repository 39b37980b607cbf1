SELECT posted_at::DATE AS posted_day, predicted, count(*) AS texts
FROM {{classified_texts}}
GROUP BY ALL
