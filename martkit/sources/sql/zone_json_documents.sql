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
), months AS (
    SELECT pulocationid, strftime(pickup_ts, '"%Y-%m"') AS name, count(*) AS n
    FROM trips GROUP BY ALL
), fleets AS (
    SELECT pulocationid, to_json(list_sort(list(DISTINCT taxi_type))) AS names
    FROM trips GROUP BY ALL
)
SELECT pulocationid,
       '{"zone":' || pulocationid || ',"fleets":' || any_value(names) || ',"trips":{'
           || string_agg(name || ':' || n, ',' ORDER BY name) || '}}' AS document
FROM months JOIN fleets USING (pulocationid)
GROUP BY pulocationid
