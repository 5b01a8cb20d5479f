WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts, file_date
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, file_date
    FROM green_trips
), judged AS (
    SELECT *, year(pickup_ts) IN (2020, 2021) AS in_years,
           in_years AND pickup_ts < file_date AS is_late
    FROM records
)
SELECT taxi_type, file_date, count(*) AS delivered,
       count(*) FILTER (in_years) AS reported,
       count(*) - count(pickup_ts) AS untimed,
       delivered - reported - untimed AS other_years,
       count(*) FILTER (is_late) AS late,
       min(date_trunc('month', pickup_ts)::DATE) FILTER (is_late) AS restates_from
FROM judged
GROUP BY taxi_type, file_date
