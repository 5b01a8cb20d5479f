WITH RECURSIVE links AS (
    SELECT src_id, dst_id, count(*) OVER (PARTITION BY src_id) AS degree
    FROM (SELECT DISTINCT src_id, dst_id FROM followers)
), scores(step, id, score) AS (
    SELECT DISTINCT 0, src_id, 1::DOUBLE FROM links
    UNION ALL
    SELECT step + 1, dst_id, 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN links ON id = src_id
    WHERE step < 10
    GROUP BY step, dst_id
)
SELECT id AS account_id, score FROM scores WHERE step = 10
