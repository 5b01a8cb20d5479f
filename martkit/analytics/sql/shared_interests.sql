WITH tagged AS (SELECT account_id, list_distinct(coalesce(interests, [])) AS tags FROM accounts)
SELECT src_id, dst_id, list_sort(list_intersect(own.tags, theirs.tags)) AS common,
       list_sort(list_filter(theirs.tags, lambda t: NOT list_contains(own.tags, t))) AS suggested,
       len(list_distinct(own.tags || theirs.tags))::INT AS union_size, len(common) > 0 AS overlap,
       coalesce(array_to_string(common[1:3], ', '), '') AS preview
FROM (SELECT DISTINCT src_id, dst_id FROM followers)
JOIN tagged AS own ON own.account_id = src_id
JOIN tagged AS theirs ON theirs.account_id = dst_id
