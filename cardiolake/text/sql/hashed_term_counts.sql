SELECT text_id, bucket, count(*) AS term_count
FROM {{hashed_tokens}}
GROUP BY ALL
