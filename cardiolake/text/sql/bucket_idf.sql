WITH hashed AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS occurrences FROM {{hashed_tokens}}
)
SELECT bucket::INTEGER AS bucket, count(DISTINCT text_id) AS texts,
    ln(((SELECT count(DISTINCT text_id) FROM sentiment_texts) + 1) / (count(DISTINCT text_id) + 1)) AS idf,
    count(DISTINCT token) AS distinct_tokens, first(token ORDER BY occurrences DESC, token) AS top_token
FROM range(2048) AS buckets(bucket)
LEFT JOIN hashed USING (bucket)
GROUP BY bucket
