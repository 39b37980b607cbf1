-- Every distinct text with its tokens, before and after the stop words are removed.
WITH stop_list AS (
    SELECT coalesce(list(lower(word)), []) AS words FROM stop_words
)
SELECT text_id, posted_at, sentiment,
    regexp_extract_all(lower(coalesce(body, '')), '[^ \t\n\x0B\f\r]+') AS tokens,
    [token FOR token IN tokens IF NOT list_contains(words, token)] AS kept_tokens
FROM (SELECT DISTINCT * FROM sentiment_texts), stop_list
