SELECT vendorid, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       pulocationid, dolocationid, file_date, total_amount, tip_amount,
       (sum(copies) OVER trip)::BIGINT AS records, count(*) OVER trip AS distinct_records
FROM (SELECT *, count(*) AS copies FROM yellow_trips GROUP BY ALL)
WINDOW trip AS (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
QUALIFY row_number() OVER (
    trip ORDER BY file_date DESC, total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST) = 1
