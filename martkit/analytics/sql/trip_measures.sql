SELECT tpep_pickup_datetime AS pickup_ts, trip_distance,
       trip_distance / ((epoch_us(tpep_dropoff_datetime) - epoch_us(pickup_ts)) / 3.6e9) AS mph,
       ln(1 + trip_distance) AS log_distance, sqrt(trip_distance) AS root_distance,
       ceil(trip_distance) AS miles_up, round(fare_amount) AS fare_half_up,
       round_even(fare_amount, 0) AS fare_half_even,
       greatest(extra, tip_amount, tolls_amount) AS largest_addon,
       sin(radians((hour(pickup_ts) + 0.5) * 15)) AS hour_sin,
       cos(radians((hour(pickup_ts) + 0.5) * 15)) AS hour_cos,
       if(tip_amount > 0, 1, 0) + if(tolls_amount > 0, 2, 0) + if(payment_type = 1, 4, 0) AS flags,
       lpad(bin(flags), 3, '0') AS flags_binary
FROM yellow_trips
WHERE isfinite(fare_amount) AND isfinite(trip_distance) AND trip_distance > 0
  AND tpep_dropoff_datetime > tpep_pickup_datetime
