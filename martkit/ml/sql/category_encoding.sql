WITH texts AS (
    SELECT payment_type::VARCHAR AS payment_type, pulocationid::VARCHAR AS pulocationid,
           store_and_fwd_flag
    FROM yellow_trips
), indexed AS (
    SELECT column_name, category, count(*) AS trips,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT
               AS category_index,
           count(*) OVER (PARTITION BY column_name) AS categories
    FROM texts UNPIVOT (category FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, category
)
SELECT * EXCLUDE categories,
       list_transform(range(categories - 1), lambda i: (i = category_index)::INT) AS one_hot
FROM indexed
