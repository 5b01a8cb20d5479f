SELECT pulocationid, row_number() OVER in_time AS place, pickup_ts,
       (epoch_us(pickup_ts) - epoch_us(lag(pickup_ts) OVER in_time)) / 1e6
           AS seconds_since_previous,
       (epoch_us(lead(pickup_ts) OVER in_time) - epoch_us(pickup_ts)) / 1e6 AS seconds_to_next
FROM (SELECT pulocationid, tpep_pickup_datetime AS pickup_ts FROM yellow_trips)
WHERE pulocationid IS NOT NULL AND pickup_ts IS NOT NULL
WINDOW in_time AS (PARTITION BY pulocationid ORDER BY pickup_ts)
