SELECT text_id, tokens, kept_tokens
FROM {{tokenized_texts}}
