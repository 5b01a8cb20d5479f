WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts, trip_distance, file_date
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, trip_distance, file_date
    FROM green_trips
), trips AS (
    SELECT *, year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month
    FROM records
    WHERE year(pickup_ts) IN (2020, 2021)
), runs AS (
    SELECT file_date AS run_date FROM records
    WHERE file_date IN (DATE '2021-11-01', DATE '2021-12-01')
    GROUP BY ALL HAVING count(DISTINCT taxi_type) = 2
)
SELECT run_date, pickup_year, pickup_month, taxi_type, count(*) AS trips_count,
       max(trip_distance) AS longest_trip
FROM runs JOIN trips ON file_date <= run_date
GROUP BY ALL
