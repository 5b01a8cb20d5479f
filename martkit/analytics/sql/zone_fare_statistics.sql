WITH fares AS (
    SELECT pulocationid, dolocationid, tpep_pickup_datetime AS pickup_ts, fare_amount AS fare,
           fare_amount - avg(fare_amount) OVER (PARTITION BY pulocationid) AS off
    FROM yellow_trips WHERE isfinite(fare_amount)
)
SELECT pulocationid, count(*) AS trips, count(DISTINCT dolocationid) AS destinations,
       sum(DISTINCT fare) AS distinct_fare_sum, avg(fare) AS mean_fare,
       var_pop(fare) AS variance_population, stddev_samp(fare) AS stddev_sample,
       if(count(DISTINCT fare) >= 3, avg(off ** 3) / avg(off ** 2) ** 1.5, NULL) AS skew,
       if(count(DISTINCT fare) >= 3, avg(off ** 4) / avg(off ** 2) ** 2 - 3, NULL)
           AS excess_kurtosis,
       first(fare ORDER BY pickup_ts, fare) FILTER (pickup_ts IS NOT NULL) AS first_fare,
       last(fare ORDER BY pickup_ts, fare) FILTER (pickup_ts IS NOT NULL) AS last_fare
FROM fares
GROUP BY pulocationid
