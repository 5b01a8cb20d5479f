WITH chosen AS (
    SELECT COLUMNS('_(amount|distance)$') FROM yellow_trips
), cells AS (
    SELECT column_name, true AS stored, if(isfinite(cell), cell, NULL) AS x
    FROM chosen UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(x) AS n, count(stored) - count(x) AS skipped, avg(x) AS mean_value,
       stddev_samp(x) AS stddev_sample, min(x) AS min_value,
       list(x ORDER BY x NULLS LAST)[ceil(0.25 * count(x))::BIGINT] AS p25,
       list(x ORDER BY x NULLS LAST)[ceil(0.50 * count(x))::BIGINT] AS p50,
       list(x ORDER BY x NULLS LAST)[ceil(0.75 * count(x))::BIGINT] AS p75, max(x) AS max_value
FROM (DESCRIBE yellow_trips) LEFT JOIN cells USING (column_name)
WHERE regexp_matches(column_name, '_(amount|distance)$')
GROUP BY column_name
