WITH used AS (
    SELECT row_number() OVER () AS trip, fare_amount, tip_amount, total_amount, trip_distance
    FROM yellow_trips
    WHERE isfinite(fare_amount) AND isfinite(tip_amount) AND isfinite(total_amount)
      AND isfinite(trip_distance)
), ranked AS MATERIALIZED (
    SELECT *, rank() OVER (PARTITION BY name ORDER BY x)
              + (count(*) OVER (PARTITION BY name, x) - 1) / 2 AS mean_rank
    FROM used UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE trip)))
), names AS (
    SELECT unnest(['fare_amount', 'tip_amount', 'total_amount', 'trip_distance'])
)
SELECT column_a, column_b, count(b.x) AS n,
       nullif(corr(a.x, b.x), 'NaN') AS pearson,
       nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman,
       covar_samp(a.x, b.x) AS covariance_sample, covar_pop(a.x, b.x) AS covariance_population
FROM names AS firsts(column_a) JOIN names AS seconds(column_b) ON column_a < column_b
LEFT JOIN ranked AS a ON a.name = column_a
LEFT JOIN ranked AS b ON b.name = column_b AND b.trip = a.trip
GROUP BY column_a, column_b
