WITH ends AS (
    SELECT dolocationid AS zone_id, tpep_dropoff_datetime AS dropoff_ts, count(*) AS dropoffs
    FROM yellow_trips
    WHERE dolocationid IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT zone_id, dropoff_ts, dropoffs, count(pulocationid) AS pickups,
       min(epoch_us(tpep_pickup_datetime) - epoch_us(dropoff_ts)) / 1e6 AS first_wait_seconds
FROM ends LEFT JOIN yellow_trips
    ON pulocationid = zone_id AND tpep_pickup_datetime > dropoff_ts
    AND tpep_pickup_datetime <= dropoff_ts + INTERVAL 300 SECOND
GROUP BY zone_id, dropoff_ts, dropoffs
