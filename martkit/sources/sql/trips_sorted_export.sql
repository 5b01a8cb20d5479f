SELECT row_number() OVER (ORDER BY tpep_pickup_datetime NULLS LAST, total_amount DESC NULLS LAST,
                                   pulocationid NULLS FIRST) - 1 AS row_index,
       tpep_pickup_datetime AS pickup_ts, total_amount, pulocationid
FROM yellow_trips
