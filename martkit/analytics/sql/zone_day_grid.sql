WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts, pulocationid
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, pulocationid
    FROM green_trips
), trips AS (
    SELECT *, year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month
    FROM records
    WHERE year(pickup_ts) IN (2020, 2021)
), grid AS (
    SELECT location_id, DATE '2020-01-01' + unnest(range(731))::INT AS pickup_date FROM taxi_zones
)
SELECT location_id, pickup_date, count(*) FILTER (taxi_type = 'yellow') AS yellow_count,
       count(*) FILTER (taxi_type = 'green') AS green_count
FROM grid LEFT JOIN trips ON pulocationid = location_id AND pickup_ts::DATE = pickup_date
GROUP BY ALL
