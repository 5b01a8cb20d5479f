WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts, pulocationid
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, pulocationid
    FROM green_trips
), placed AS (
    SELECT coalesce(borough, 'unknown') AS borough, taxi_type
    FROM records LEFT JOIN taxi_zones ON location_id = pulocationid
    WHERE year(pickup_ts) IN (2020, 2021)
)
SELECT borough, taxi_type, count(*) AS trips FROM placed GROUP BY borough, taxi_type
UNION ALL
SELECT borough, NULL, count(*) FROM placed GROUP BY borough
UNION ALL
SELECT NULL, taxi_type, count(*) FROM placed GROUP BY taxi_type
