WITH points AS (
    SELECT * FROM labeled_points
    WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
), cells AS (
    SELECT point_id, unnest(range(1, 11))::INT AS feature, unnest(features) AS x FROM points
), scaled AS (
    SELECT point_id, feature,
           coalesce(x / nullif(sum(abs(x)) OVER (PARTITION BY point_id), 0), 0) AS by_norm,
           coalesce(x / nullif(stddev_samp(x) OVER place, 0), 0) AS by_deviation,
           coalesce((x - min(x) OVER place) / nullif(max(x) OVER place - min(x) OVER place, 0), 0.5)
               AS by_range,
           coalesce(x / nullif(max(abs(x)) OVER place, 0), 0) AS by_largest
    FROM cells
    WINDOW place AS (PARTITION BY feature)
)
SELECT point_id, list(by_norm ORDER BY feature) AS unit_norm,
       list(by_deviation ORDER BY feature) AS standardized,
       list(by_range ORDER BY feature) AS min_max, list(by_largest ORDER BY feature) AS max_abs
FROM scaled
GROUP BY point_id
