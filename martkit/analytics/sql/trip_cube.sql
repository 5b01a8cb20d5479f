WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts,
           vendorid, payment_type, tip_amount
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime,
           vendorid, payment_type, tip_amount
    FROM green_trips
), trips AS (
    SELECT *, year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month
    FROM records
    WHERE year(pickup_ts) IN (2020, 2021)
)
SELECT grouping(taxi_type, vendorid, payment_type)::INT AS summed_over,
       taxi_type, vendorid, payment_type, count(*) AS trips,
       avg(tip_amount) FILTER (isfinite(tip_amount)) AS avg_tip
FROM trips
GROUP BY CUBE (taxi_type, vendorid, payment_type)
HAVING count(*) > 0
