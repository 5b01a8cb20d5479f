WITH RECURSIVE ids AS (SELECT src_id AS id FROM followers UNION SELECT dst_id FROM followers),
links AS (SELECT src_id, dst_id FROM followers UNION SELECT dst_id, src_id FROM followers),
smallest(id, component_id) USING KEY (id) AS (
    SELECT id, id FROM ids
    UNION ALL
    SELECT dst_id, min(news.component_id)
    FROM smallest AS news
    JOIN links ON src_id = news.id
    JOIN recurring.smallest AS known ON known.id = dst_id
    WHERE news.component_id < known.component_id
    GROUP BY dst_id
)
SELECT account_id, handle, component_id FROM smallest JOIN accounts ON account_id = id
