WITH points AS (
    SELECT * FROM labeled_points
    WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
)
SELECT point_id, list_prepend(batch_no, features) AS assembled, [b, c] AS sliced,
       list_transform(features, lambda x, i: x * (i - 1)) AS scaled,
       [a, a * a, a * a * a, b, a * b, a * a * b, b * b, a * b * b, b * b * b] AS polynomial,
       a + b AS pair_sum, [a * c, a * d, b * c, b * d] AS interaction,
       list_transform(range(10), lambda k: sqrt(if(k = 0, 0.1, 0.2)) * list_sum(
           list_transform(features, lambda x, i: x * cos(pi() * (i - 0.5) * k / 10))))
           AS cosine_terms
FROM (SELECT *, features[1] AS a, features[2] AS b, features[3] AS c, features[4] AS d FROM points)
