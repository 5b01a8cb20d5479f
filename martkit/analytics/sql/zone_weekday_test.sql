WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts, pulocationid
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, pulocationid
    FROM green_trips
), seen AS (
    SELECT pulocationid, isodow(pickup_ts) AS weekday, count(*) AS n
    FROM records WHERE year(pickup_ts) IN (2020, 2021) AND pulocationid IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT isodow(range) AS weekday, count(*) / 731 AS share
    FROM range(DATE '2020-01-01', DATE '2022-01-01', INTERVAL 1 DAY)
    GROUP BY ALL
)
SELECT pulocationid, sum(n)::BIGINT AS trips, sum(n * n / share) / trips - trips AS statistic,
       exp(-statistic / 2) * (1 + statistic / 2 + statistic * statistic / 8) AS p_value
FROM seen JOIN calendar USING (weekday)
GROUP BY pulocationid
