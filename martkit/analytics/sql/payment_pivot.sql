WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts,
           pulocationid, payment_type, total_amount
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime,
           pulocationid, payment_type, total_amount
    FROM green_trips
), trips AS (
    SELECT *, year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month
    FROM records
    WHERE year(pickup_ts) IN (2020, 2021)
)
SELECT pulocationid, count(*) FILTER (payment_type = 1) AS card,
       count(*) FILTER (payment_type = 2) AS cash,
       count(*) FILTER (payment_type NOT IN (1, 2)) AS other,
       count(*) FILTER (payment_type IS NULL) AS unknown,
       avg(total_amount) FILTER (payment_type = 1 AND isfinite(total_amount)) AS card_avg_total,
       avg(total_amount) FILTER (payment_type = 2 AND isfinite(total_amount)) AS cash_avg_total
FROM trips
GROUP BY pulocationid
