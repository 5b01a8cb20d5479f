SELECT file_format, file_date, count(*) AS trips,
       count(*) FILTER (store_and_fwd_flag IS NULL) AS null_flags,
       count(*) FILTER (store_and_fwd_flag = '') AS empty_flags,
       max(tpep_pickup_datetime) AS last_pickup,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue, 0::BIGINT AS changed_rows
FROM (SELECT *, unnest(['csv', 'json', 'orc', 'parquet']) AS file_format FROM yellow_trips)
GROUP BY ALL
