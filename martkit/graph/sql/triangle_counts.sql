WITH ids AS (SELECT src_id AS id FROM followers UNION SELECT dst_id FROM followers),
links AS (
    SELECT DISTINCT least(src_id, dst_id) AS low, greatest(src_id, dst_id) AS high
    FROM followers WHERE src_id != dst_id
), corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS corner
    FROM links AS a
    JOIN links AS b ON b.low = a.high
    JOIN links AS c ON c.low = a.low AND c.high = b.high
)
SELECT account_id, handle, count(corner) AS triangles
FROM ids JOIN accounts ON account_id = id LEFT JOIN corners ON corner = id
GROUP BY ALL
