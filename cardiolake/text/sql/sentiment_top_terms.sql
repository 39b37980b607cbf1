WITH labelled AS (
    FROM {{tokenized_texts}} WHERE sentiment IS NOT NULL
), used AS (
    SELECT text_id, sentiment, unnest(kept_tokens) AS token FROM labelled
), rarity AS (
    SELECT token, ln(((SELECT count(*) FROM labelled) + 1) / (count(DISTINCT text_id) + 1)) AS idf
    FROM used
    GROUP BY token
)
SELECT sentiment, token,
    (row_number() OVER (PARTITION BY sentiment ORDER BY count(*) * idf DESC, token))::INTEGER AS term_rank,
    count(*) AS occurrences, count(*) * idf AS weight
FROM used
JOIN rarity USING (token)
GROUP BY sentiment, token, idf
QUALIFY term_rank <= 20
