WITH classes AS (
    SELECT sentiment, count(DISTINCT text_id) AS texts
    FROM sentiment_texts
    WHERE sentiment IS NOT NULL
    GROUP BY sentiment
), priors AS (
    SELECT sentiment, (row_number() OVER (ORDER BY texts DESC, sentiment) - 1)::INTEGER AS label_index,
        ln((texts + 1) / sum(texts + 1) OVER ()) AS log_prior
    FROM classes
), counts AS (
    SELECT sentiment, bucket, count(*) AS occurrences FROM {{hashed_tokens}} GROUP BY ALL
), masses AS (
    SELECT *, coalesce(occurrences, 0) * idf + 1 AS mass
    FROM (FROM priors, {{training_idf}})
    LEFT JOIN counts USING (sentiment, bucket)
)
SELECT sentiment, bucket, label_index, log_prior, idf, ln(mass / sum(mass) OVER (PARTITION BY sentiment)) AS log_weight
FROM masses
