WITH points AS (
    SELECT * FROM labeled_points
    WHERE len(features) = 10 AND len(list_filter(features, lambda x: isfinite(x))) = 10
), cells AS (
    SELECT point_id, unnest(range(1, 11))::INT AS feature, unnest(features) AS x FROM points
)
SELECT feature, count(*) AS n, avg(x) AS mean_value, var_samp(x) AS variance_sample,
       count(*) FILTER (x != 0) AS non_zeros, min(x) AS min_value, max(x) AS max_value,
       sum(abs(x)) AS norm_l1, sqrt(sum(x * x)) AS norm_l2,
       if(count(DISTINCT x) <= 10, list_sort(list(DISTINCT x)), NULL) AS categories
FROM cells
GROUP BY feature
