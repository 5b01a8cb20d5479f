WITH yellow AS (SELECT (COLUMNS(* EXCLUDE file_date))::VARCHAR FROM yellow_trips),
green AS (SELECT (COLUMNS(* EXCLUDE file_date))::VARCHAR FROM green_trips),
cells AS (
    SELECT 'yellow' AS taxi_type, *
    FROM yellow UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'green', * FROM green UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), names AS (
    SELECT 'yellow' AS taxi_type, column_name FROM (DESCRIBE yellow_trips)
    UNION ALL
    SELECT 'green', column_name FROM (DESCRIBE green_trips)
), declared AS (
    SELECT *, cells.taxi_type AS stored, try_cast(cell AS DOUBLE) AS x,
           CASE WHEN column_name IN ('vendorid', 'passenger_count', 'ratecodeid', 'pulocationid',
                                     'dolocationid', 'payment_type', 'trip_type') THEN 'int'
                WHEN column_name LIKE '%datetime' THEN 'timestamp'
                WHEN column_name = 'store_and_fwd_flag' THEN 'string'
                ELSE 'double' END AS declared_type
    FROM names LEFT JOIN cells USING (taxi_type, column_name)
    WHERE column_name != 'file_date'
)
SELECT taxi_type, column_name, declared_type, count(stored) AS row_count,
       count(stored) - count(cell) AS null_count,
       count(*) FILTER (declared_type = 'int'
           AND NOT (x BETWEEN -2147483648 AND 2147483647 AND x = trunc(x))) AS misfit_count
FROM declared
GROUP BY ALL
