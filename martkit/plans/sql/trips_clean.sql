SELECT tpep_pickup_datetime AS pickup_ts, pulocationid, total_amount,
       if(passenger_count IS NULL OR isnan(passenger_count), 1, passenger_count) AS passenger_count,
       nullif(ratecodeid, 99) AS ratecodeid,
       if(upper(trim(store_and_fwd_flag, ' ')) IN ('Y', 'N'), upper(trim(store_and_fwd_flag, ' ')),
          'unknown') AS store_and_fwd_flag,
       CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                 OR pulocationid IS NULL OR total_amount IS NULL THEN 'missing'
            WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'bad_time'
            WHEN total_amount < 0 OR NOT isfinite(total_amount) THEN 'bad_amount'
            WHEN NOT isfinite(trip_distance) OR trip_distance NOT BETWEEN 0 AND 100
                THEN 'bad_distance'
            ELSE 'ok' END AS status
FROM yellow_trips
