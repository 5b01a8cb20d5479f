WITH records AS (
    SELECT *, 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts,
           tpep_dropoff_datetime AS dropoff_ts
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT *, 'green' AS taxi_type, lpep_pickup_datetime AS pickup_ts,
           lpep_dropoff_datetime AS dropoff_ts
    FROM green_trips
)
SELECT try_cast(vendorid AS INT) AS vendor_id, pulocationid AS pickup_location_id, pickup_ts,
       dolocationid AS dropoff_location_id, dropoff_ts,
       try_cast(trunc(ratecodeid) AS INT) AS rate_code_id,
       try_cast(trunc(passenger_count) AS INT) AS passenger_count,
       store_and_fwd_flag, trip_distance, total_amount, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, congestion_surcharge, taxi_type,
       year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month,
       quarter(pickup_ts)::INT AS pickup_quarter
FROM records
WHERE year(pickup_ts) IN (2020, 2021)
