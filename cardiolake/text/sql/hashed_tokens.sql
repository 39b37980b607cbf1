-- One row per occurrence of a kept token, with its bucket: MurmurHash3 (x86, 32 bits, seed 42) modulo 2048.
-- Multiplying a 32-bit word by 2^32 + 1 writes it twice, so that a division rotates it.
WITH RECURSIVE occurrences AS (
    SELECT text_id, sentiment, unnest(kept_tokens) AS token FROM {{tokenized_texts}}
), words AS (
    SELECT token, strlen(token) AS size, place // 4 AS word_no,
        sum(('0x' || substr(hex(encode(token)), 2 * place + 1, 2))::BIGINT << (8 * (place % 4))) AS word
    FROM (SELECT token, unnest(range(strlen(token))) AS place FROM (SELECT DISTINCT token FROM occurrences))
    GROUP BY ALL
), scrambled AS (
    SELECT token, size, word_no,
        (word * 3432918353 % 4294967296) * 4294967297 // (1 << 17) * 461845907 % 4294967296 AS word
    FROM words
), mixed(token, size, words_done, state) AS (
    SELECT DISTINCT token, size, 0::BIGINT, 42::HUGEINT FROM words
    UNION ALL
    SELECT mixed.token, mixed.size, words_done + 1,
        CASE WHEN 4 * (words_done + 1) <= mixed.size
            THEN (xor(state, word) * 4294967297 // (1 << 19) * 5 + 3864292196) % 4294967296
            ELSE xor(state, word)
        END
    FROM mixed
    JOIN scrambled ON scrambled.token = mixed.token AND word_no = words_done
), finished AS (
    SELECT token, xor(state, size) AS a,
        xor(a, a >> 16) * 2246822507 % 4294967296 AS b,
        xor(b, b >> 13) * 3266489909 % 4294967296 AS c,
        (xor(c, c >> 16) % 2048)::INTEGER AS bucket
    FROM mixed
    WHERE 4 * words_done >= size
)
SELECT text_id, sentiment, token, bucket
FROM occurrences
JOIN finished USING (token)
