WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[^ \t\n\v\f\r]+')) AS term
    FROM documents
)
SELECT doc_id, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS doc_count,
       term_count * ln(((SELECT count(*) FROM documents) + 1) / (doc_count + 1)) AS weight
FROM terms
GROUP BY doc_id, term
QUALIFY doc_count >= 2
