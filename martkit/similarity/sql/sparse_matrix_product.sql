WITH follows AS (
    SELECT dst_id, src_id, sum(weight) AS weight FROM followers WHERE isfinite(weight) GROUP BY ALL
), ratings AS (
    SELECT account_id AS src_id, movie_id, sum(rating) AS rating
    FROM movie_ratings WHERE isfinite(rating) GROUP BY ALL
)
SELECT dst_id AS account_id, movie_id, sum(weight * rating) AS product, count(*) AS terms
FROM follows JOIN ratings USING (src_id)
GROUP BY ALL
