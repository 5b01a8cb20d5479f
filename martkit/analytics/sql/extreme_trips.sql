WITH placed AS (
    SELECT total_amount, tpep_pickup_datetime AS pickup_ts,
           row_number() OVER (ORDER BY total_amount DESC, tpep_pickup_datetime) AS from_top,
           row_number() OVER (ORDER BY total_amount, tpep_pickup_datetime) AS from_bottom
    FROM yellow_trips WHERE isfinite(total_amount)
)
SELECT high.from_top::INT AS place,
       high.total_amount AS high_total, high.pickup_ts AS high_pickup_ts,
       low.total_amount AS low_total, low.pickup_ts AS low_pickup_ts
FROM placed AS high JOIN placed AS low ON high.from_top = low.from_bottom
WHERE high.from_top <= 100
