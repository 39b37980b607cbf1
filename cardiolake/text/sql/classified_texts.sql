-- Every distinct text with the class that the model of all labelled texts gives it, and that class's posterior.
WITH model AS MATERIALIZED (
    FROM {{train_sentiment_model}}
), evidence AS (
    SELECT text_id, label_index, sum(term_count * idf * log_weight ORDER BY bucket) AS log_likelihood
    FROM {{hashed_term_counts}}
    JOIN model USING (bucket)
    GROUP BY ALL
), candidates AS (
    FROM (SELECT DISTINCT text_id, posted_at, sentiment FROM sentiment_texts),
        (SELECT DISTINCT sentiment AS predicted, label_index, log_prior FROM model)
), scored AS (
    SELECT *, log_prior + coalesce(log_likelihood, 0) AS score, max(score) OVER (PARTITION BY text_id) AS best
    FROM candidates
    LEFT JOIN evidence USING (text_id, label_index)
)
SELECT text_id, posted_at, sentiment, predicted, 1 / sum(exp(score - best)) OVER (PARTITION BY text_id) AS confidence
FROM scored
QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY score DESC, label_index) = 1
