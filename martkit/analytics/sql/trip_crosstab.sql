WITH cells AS (
    SELECT pulocationid, dolocationid, count(*) AS trips,
           sum(total_amount) FILTER (isfinite(total_amount)) AS amount
    FROM yellow_trips
    GROUP BY ALL
)
SELECT row_value, column_value, coalesce(trips, 0) AS trips, amount
FROM (SELECT DISTINCT pulocationid AS row_value FROM cells)
CROSS JOIN (SELECT DISTINCT dolocationid AS column_value FROM cells)
LEFT JOIN cells
    ON pulocationid IS NOT DISTINCT FROM row_value AND dolocationid IS NOT DISTINCT FROM column_value
