WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts, trip_distance
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, trip_distance
    FROM green_trips
), trips AS (
    SELECT *, year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month
    FROM records
    WHERE year(pickup_ts) IN (2020, 2021)
)
SELECT pickup_year, pickup_month, taxi_type, max(trip_distance) AS longest_trip
FROM trips
GROUP BY ALL
