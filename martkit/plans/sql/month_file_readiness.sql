WITH records AS (
    SELECT 'yellow' AS taxi_type, file_date, date_trunc('month', tpep_pickup_datetime) AS picked
    FROM yellow_trips
    UNION ALL
    SELECT 'green', file_date, date_trunc('month', lpep_pickup_datetime) FROM green_trips
), schedule AS (
    SELECT day::DATE AS month_start, unnest(['yellow', 'green']) AS taxi_type
    FROM generate_series(DATE '2020-01-01', DATE '2021-12-01', INTERVAL 1 MONTH) AS months(day)
), counts AS (
    SELECT month_start, taxi_type,
           count(*) FILTER (file_date = month_start) AS file_rows,
           count(*) FILTER (file_date = month_start AND picked IS DISTINCT FROM month_start)
               AS stray_rows,
           count(*) FILTER (picked = month_start) AS pickup_rows
    FROM schedule LEFT JOIN records USING (taxi_type)
    GROUP BY ALL
)
SELECT *, min(file_rows) OVER (PARTITION BY month_start) > 0 AS ready FROM counts
