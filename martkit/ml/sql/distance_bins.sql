WITH distances AS (SELECT trip_distance FROM yellow_trips WHERE isfinite(trip_distance)),
splits AS (
    SELECT DISTINCT trip_distance AS split FROM distances
    QUALIFY row_number() OVER (ORDER BY trip_distance)
        IN (ceil(count(*) OVER () / 3), ceil(2 * count(*) OVER () / 3))
)
SELECT trip_distance, count(*) AS trips, (trip_distance > 0.5)::INT AS above_threshold,
       (trip_distance >= 1)::INT + (trip_distance >= 3)::INT + (trip_distance >= 10)::INT
           AS given_bin,
       (SELECT count(*)::INT FROM splits WHERE split <= trip_distance) AS quantile_bin
FROM distances
GROUP BY trip_distance
