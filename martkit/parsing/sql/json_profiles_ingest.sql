WITH parsed AS (
    SELECT account_id, profile_json, if(json_valid(profile_json), profile_json, '0')::JSON AS body
    FROM accounts
), judged AS (
    SELECT account_id, body,
           CASE WHEN NOT regexp_matches(coalesce(profile_json, ''), '[^ \t\n\v\f\r]') THEN 'missing'
                WHEN json_type(body) != 'OBJECT'
                     OR json_type(body, '$.visits') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                     OR try_cast(body ->> 'visits' AS HUGEINT) > 9223372036854775807
                     OR json_type(body, '$.verified') NOT IN ('NULL', 'BOOLEAN')
                     OR json_type(body, '$.address') NOT IN ('NULL', 'OBJECT')
                     OR json_type(body, '$.aka') NOT IN ('NULL', 'ARRAY') THEN 'corrupt'
                ELSE 'ok' END AS status
    FROM parsed
)
SELECT account_id, status, (sound ->> 'visits')::BIGINT AS visits,
       (sound ->> 'verified')::BOOLEAN AS verified, sound ->> '$.address.city' AS city,
       sound ->> '$.address.state' AS state,
       if(json_type(sound, '$.aka') = 'ARRAY', json_array_length(sound, '$.aka'), NULL)::INT
           AS aka_count,
       sound ->> '$.aka[0]' AS first_aka
FROM (SELECT *, if(status = 'ok', body, NULL) AS sound FROM judged)
