SELECT pulocationid, fare_amount, percent_rank() OVER fares AS relative_rank,
       cume_dist() OVER fares AS cumulative_share, (ntile(4) OVER fares)::INT AS quartile
FROM yellow_trips
WHERE pulocationid IS NOT NULL AND isfinite(fare_amount)
WINDOW fares AS (PARTITION BY pulocationid ORDER BY fare_amount)
