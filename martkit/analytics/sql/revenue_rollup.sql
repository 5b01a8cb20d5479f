WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts, total_amount
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, total_amount
    FROM green_trips
), trips AS (
    SELECT *, year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month
    FROM records
    WHERE year(pickup_ts) IN (2020, 2021)
)
SELECT bit_count(grouping(pickup_year, pickup_quarter, pickup_month))::INT AS level,
       pickup_year, pickup_quarter, pickup_month, count(*) AS trips,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM (SELECT *, quarter(pickup_ts)::INT AS pickup_quarter FROM trips)
GROUP BY ROLLUP (pickup_year, pickup_quarter, pickup_month)
HAVING count(*) > 0
