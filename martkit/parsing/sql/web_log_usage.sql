WITH parsed AS (
    SELECT unnest(regexp_extract(line,
        '^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) '
            || '"([^"]+)" "([^"]+)"',
        ['address', 'identity', 'who', 'time', 'asked', 'status', 'size']))
    FROM access_log
), keyed AS (
    SELECT *, address != '' AND who != '"-"' AS known FROM parsed
)
SELECT if(known, address, NULL) AS ip, if(known, who, NULL) AS user_name,
       if(known, asked, NULL) AS request, count(*) AS hits,
       sum(if(regexp_full_match(size, '\d{1,18}'), size::BIGINT, 0))::BIGINT AS total_bytes
FROM keyed
GROUP BY ALL
