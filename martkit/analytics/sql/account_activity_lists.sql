WITH follows AS (
    SELECT src_id AS account_id, list_sort(list(DISTINCT dst_id)) AS ids FROM followers GROUP BY 1
), ratings AS (
    SELECT account_id, list_sort(list(movie_id)) AS ids FROM movie_ratings GROUP BY 1
), chat AS (
    SELECT account_id, list_sort(list(line_id)) AS ids
    FROM chat_lines WHERE account_id IS NOT NULL GROUP BY 1
)
SELECT account_id, coalesce(follows.ids, []) AS followed_ids,
       coalesce(ratings.ids, []) AS rated_movies, coalesce(chat.ids, []) AS line_ids
FROM follows FULL JOIN ratings USING (account_id) FULL JOIN chat USING (account_id)
