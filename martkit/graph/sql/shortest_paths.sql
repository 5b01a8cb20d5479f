WITH RECURSIVE ids AS (SELECT src_id AS id FROM followers UNION SELECT dst_id FROM followers),
links AS (
    SELECT src_id, dst_id, coalesce(weight, 1) AS cost FROM followers
    WHERE isfinite(cost) AND cost >= 0
), reached(id, distance) USING KEY (id) AS (
    SELECT id, 0::DOUBLE FROM ids WHERE id = 42
    UNION ALL
    SELECT dst_id, min(news.distance + cost)
    FROM reached AS news
    JOIN links ON src_id = news.id
    LEFT JOIN recurring.reached AS known ON known.id = dst_id
    WHERE known.id IS NULL OR news.distance + cost < known.distance
    GROUP BY dst_id
)
SELECT id AS account_id, distance FROM ids LEFT JOIN reached USING (id)
