WITH vectors AS (
    SELECT text_id, list(bucket ORDER BY bucket) AS buckets, list(term_count * idf ORDER BY bucket) AS weights
    FROM {{hashed_term_counts}}
    JOIN {{training_idf}} USING (bucket)
    GROUP BY text_id
)
SELECT text_id, coalesce(buckets, []) AS buckets, coalesce(weights, []) AS weights
FROM (SELECT DISTINCT text_id FROM sentiment_texts)
LEFT JOIN vectors USING (text_id)
