WITH texts AS (
    SELECT false AS is_item, doc_id AS id, NULL::VARCHAR AS item_id, text FROM documents
    UNION ALL
    SELECT true, row_number() OVER (), item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT is_item, id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT is_item, id, item_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
    FROM words
), item_windows AS (
    SELECT item_id, len(next_ten) AS size, array_to_string(next_ten, ' ') AS content
    FROM ahead WHERE is_item AND len(next_ten) = least(n_words, 10)
), document_windows AS (
    SELECT id AS doc_id, place, size, array_to_string(next_ten[:size], ' ') AS content
    FROM ahead JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(next_ten)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM document_windows JOIN item_windows USING (size, content)
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
GROUP BY id
