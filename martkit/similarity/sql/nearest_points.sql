WITH points AS (
    SELECT * FROM labeled_points
    WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
)
SELECT point_id, sqrt(list_sum(list_transform(features, lambda x: (x - 0.5) ** 2))) AS distance
FROM points
ORDER BY distance, point_id
LIMIT 10
