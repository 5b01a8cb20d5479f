WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts, total_amount
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, total_amount
    FROM green_trips
)
SELECT time_bucket(INTERVAL 12 HOUR, pickup_ts, INTERVAL 5 HOUR) AS shift_start, taxi_type,
       count(*) AS trips, sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM records WHERE year(pickup_ts) IN (2020, 2021)
GROUP BY ALL
