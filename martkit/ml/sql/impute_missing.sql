WITH known AS (
    SELECT tpep_pickup_datetime AS pickup_ts,
           if(isfinite(trip_distance), trip_distance, NULL) AS miles,
           if(isfinite(passenger_count), passenger_count, NULL) AS people
    FROM yellow_trips
)
SELECT pickup_ts, coalesce(miles, (SELECT avg(miles) FROM known)) AS trip_distance,
       coalesce(people, (SELECT list_sort(list(people))[ceil(count(people) / 2)::BIGINT]
                         FROM known)) AS passenger_count,
       miles IS NULL AS distance_missing, people IS NULL AS passengers_missing
FROM known
