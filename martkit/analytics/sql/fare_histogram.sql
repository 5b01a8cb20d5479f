WITH fares AS (SELECT fare_amount AS fare FROM yellow_trips WHERE isfinite(fare_amount)),
span AS (SELECT min(fare) AS low, (max(fare) - min(fare)) / 20 AS width FROM fares),
given(bucket, lower_edge, upper_edge) AS (
    VALUES (0, 0, 5), (1, 5, 10), (2, 10, 20), (3, 20, 50), (4, 50, 100)
), even AS (
    SELECT unnest(range(if(width > 0, 20, 1)))::INT AS bucket, low, width
    FROM span WHERE low IS NOT NULL
)
SELECT 'given' AS scheme, bucket, lower_edge::DOUBLE AS lower_edge,
       upper_edge::DOUBLE AS upper_edge,
       (SELECT count(*) FROM fares
        WHERE fare >= lower_edge AND (fare < upper_edge OR bucket = 4 AND fare = 100)) AS trips
FROM given
UNION ALL
SELECT 'even', bucket, low + bucket * width, low + (bucket + 1) * width,
       (SELECT count(*) FROM fares
        WHERE width = 0 OR least(floor((fare - low) / width), 19) = bucket)
FROM even
