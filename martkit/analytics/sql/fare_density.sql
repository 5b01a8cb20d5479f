WITH fares AS (
    SELECT 'yellow' AS taxi_type, fare_amount FROM yellow_trips
    UNION ALL
    SELECT 'green', fare_amount FROM green_trips
)
SELECT taxi_type, fare,
       avg(exp(-0.5 * pow((fare - fare_amount) / 3, 2))) / (3 * sqrt(2 * pi())) AS density
FROM (SELECT *, unnest(range(101))::INT AS fare FROM fares WHERE isfinite(fare_amount))
GROUP BY taxi_type, fare
