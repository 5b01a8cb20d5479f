WITH ids AS (SELECT src_id AS id FROM followers UNION SELECT dst_id FROM followers),
older AS (
    SELECT dst_id, fan.age FROM followers
    JOIN accounts AS fan ON fan.account_id = src_id
    JOIN accounts AS star ON star.account_id = dst_id
    WHERE fan.age > star.age
)
SELECT id AS account_id, handle,
       (SELECT count(*) FROM followers WHERE dst_id = id) AS in_degree,
       (SELECT count(*) FROM followers WHERE src_id = id) AS out_degree,
       (SELECT count(*) FROM older WHERE dst_id = id) AS older_count,
       (SELECT avg(older.age) FROM older WHERE dst_id = id) AS older_avg_age
FROM ids LEFT JOIN accounts ON accounts.account_id = id
