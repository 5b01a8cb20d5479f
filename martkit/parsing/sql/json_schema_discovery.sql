WITH parsed AS (
    SELECT if(json_valid(profile_json), profile_json, '0')::JSON AS body FROM accounts
), fields AS (
    SELECT key AS field_name,
           CASE WHEN type = 'UBIGINT' AND try_cast(value AS BIGINT) IS NULL THEN 'double'
                WHEN type IN ('BIGINT', 'UBIGINT') THEN 'bigint'
                WHEN type = 'OBJECT' THEN 'struct'
                WHEN type = 'VARCHAR' THEN 'string'
                WHEN type != 'NULL' THEN lower(type) END AS kind
    FROM parsed, json_each(body)
    WHERE json_type(body) = 'OBJECT'
)
SELECT field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(kind) AS filled
FROM fields
GROUP BY field_name
