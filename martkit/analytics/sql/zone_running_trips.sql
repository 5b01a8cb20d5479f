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
), daily AS (
    SELECT pulocationid, pickup_ts::DATE AS pickup_date, count(*) AS trips
    FROM trips WHERE pulocationid IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(trips) OVER zone_days)::BIGINT AS trips_so_far,
       (sum(trips) OVER (zone_days ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))::BIGINT
           AS trips_from_here,
       (sum(trips) OVER (zone_days RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS trips_7_days,
       avg(trips) OVER (zone_days ROWS 6 PRECEDING) AS avg_7_rows
FROM daily
WINDOW zone_days AS (PARTITION BY pulocationid ORDER BY pickup_date)
