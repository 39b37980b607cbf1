-- Each bucket's inverse document frequency among the labelled texts.
SELECT bucket::INTEGER AS bucket,
    ln(((SELECT count(DISTINCT text_id) FROM sentiment_texts WHERE sentiment IS NOT NULL) + 1)
        / (count(DISTINCT text_id) FILTER (sentiment IS NOT NULL) + 1)) AS idf
FROM range(2048) AS buckets(bucket)
LEFT JOIN {{hashed_tokens}} USING (bucket)
GROUP BY bucket
