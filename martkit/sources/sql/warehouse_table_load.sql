SELECT file_date, service_zone, count(*) AS trips,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM yellow_trips LEFT JOIN taxi_zones ON location_id = pulocationid
GROUP BY ALL
