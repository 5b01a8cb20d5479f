SELECT pulocationid,
       row_number() OVER (PARTITION BY pulocationid
                          ORDER BY trip_distance DESC, tpep_pickup_datetime NULLS LAST) AS place,
       trip_distance, tpep_pickup_datetime AS pickup_ts, rank() OVER longest AS distance_rank,
       (dense_rank() OVER longest)::INT AS distance_level
FROM yellow_trips
WHERE pulocationid IS NOT NULL AND isfinite(trip_distance)
WINDOW longest AS (PARTITION BY pulocationid ORDER BY trip_distance DESC)
QUALIFY distance_level <= 3
