WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts,
           pulocationid, dolocationid, total_amount
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime,
           pulocationid, dolocationid, total_amount
    FROM green_trips
), trips AS (
    SELECT *, year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month
    FROM records
    WHERE year(pickup_ts) IN (2020, 2021)
)
SELECT taxi_type, coalesce(origin.borough, 'unknown') AS pickup_borough,
       coalesce(goal.borough, 'unknown') AS dropoff_borough, count(*) AS trips,
       avg(total_amount) FILTER (isfinite(total_amount)) AS avg_total
FROM trips
LEFT JOIN taxi_zones AS origin ON origin.location_id = pulocationid
LEFT JOIN taxi_zones AS goal ON goal.location_id = dolocationid
GROUP BY ALL
