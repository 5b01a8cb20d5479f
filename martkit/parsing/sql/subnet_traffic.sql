WITH parsed AS (
    SELECT unnest(regexp_extract(
        line,
        '^([\d.]+) \S+ \S+ \[([\w:/]+\s[+\-]\d{4})\] ".+?" (\d{3}) ([\d\-]+) "[^"]+" "[^"]+"',
        ['ip', 'logged', 'status', 'size']))
    FROM access_log
)
SELECT make_timestamp(epoch_us(try_strptime(logged, '%d/%b/%Y:%H:%M:%S %z')))::DATE AS day,
       nullif(array_to_string(string_split(ip, '.')[:2], '.'), '') AS network,
       count(*) AS hits, count(*) FILTER (status >= '400') AS failures,
       sum(if(regexp_full_match(size, '\d{1,18}'), size, '0')::BIGINT)::BIGINT AS total_bytes
FROM parsed
GROUP BY ALL
