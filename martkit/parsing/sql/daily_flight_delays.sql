WITH records AS (
    SELECT list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda f: if(starts_with(f, '"'), f[2:-2], f)) AS field
    FROM flight_lines
    WHERE line != ''
), dated AS (
    SELECT field,
           if(len(field) = 8 AND regexp_full_match(field[1], '\d{4}-\d\d-\d\d')
                  AND regexp_full_match(field[5], '|NA|[+-]?\d{1,9}')
                  AND regexp_full_match(field[6], '|NA|[+-]?\d{1,9}'),
              try_cast(field[1] AS DATE), NULL) AS flight_date
    FROM records
    WHERE field[1] != 'date'
)
SELECT flight_date, count(*) AS flights,
       avg(try_cast(field[5] AS INT)) FILTER (flight_date IS NOT NULL) AS avg_dep_delay,
       avg(try_cast(field[6] AS INT)) FILTER (flight_date IS NOT NULL) AS avg_arr_delay
FROM dated
GROUP BY flight_date
