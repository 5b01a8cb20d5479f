SELECT tpep_pickup_datetime AS pickup_ts, passenger_count, trip_distance,
       if(isfinite(passenger_count * trip_distance), passenger_count * trip_distance, NULL)
           AS by_row,
       by_row AS by_batch, by_row AS by_sql
FROM yellow_trips
