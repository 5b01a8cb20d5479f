WITH records AS MATERIALIZED (
    SELECT *, row_number() OVER () AS record
    FROM (SELECT 'yellow' AS taxi_type, * FROM yellow_trips
          UNION ALL BY NAME
          SELECT 'green' AS taxi_type, * FROM green_trips)
    WHERE isfinite(total_amount)
), listed AS (
    SELECT record, charge, amount
    FROM (UNPIVOT records
          ON fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
             congestion_surcharge, airport_fee, ehail_fee
          INTO NAME charge VALUE amount)
    WHERE isfinite(amount)
), charges AS (
    SELECT * FROM listed
    UNION ALL
    SELECT record, 'unexplained', total_amount - coalesce(sum(amount), 0)
    FROM records LEFT JOIN listed USING (record)
    GROUP BY record, total_amount
)
SELECT taxi_type, file_date, charge, count(*) AS trips, sum(amount) AS amount
FROM charges JOIN records USING (record)
WHERE abs(amount) >= 0.005
GROUP BY ALL
