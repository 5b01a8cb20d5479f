SELECT pulocationid, file_date, fare_amount,
       avg(fare_amount) OVER (PARTITION BY pulocationid, file_date) AS group_mean,
       fare_amount - group_mean AS centered_fare
FROM yellow_trips
WHERE isfinite(fare_amount)
