WITH cut AS (
    SELECT doc_id, text, regexp_extract_all(lower(coalesce(text, '')), '[^ \t\n\v\f\r]+') AS tokens
    FROM documents
), kept AS (
    SELECT *, list_filter(tokens, lambda t:
               t NOT IN ('a', 'an', 'and', 'in', 'is', 'it', 'of', 'the', 'to')) AS kept_tokens
    FROM cut
)
SELECT doc_id, len(tokens)::INT AS token_count,
       len(regexp_extract_all(lower(coalesce(text, '')), '\w+'))::INT AS word_count, kept_tokens,
       list_transform(list_zip(kept_tokens, kept_tokens[2:], true),
                      lambda pair: pair[1] || ' ' || pair[2]) AS bigrams
FROM kept
