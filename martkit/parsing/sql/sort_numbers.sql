SELECT row_number() OVER (ORDER BY piece::BIGINT) AS place, piece::BIGINT AS number
FROM (SELECT unnest(string_split(line, ' ')) AS piece FROM chat_lines)
WHERE regexp_full_match(piece, '[+-]?[0-9]{1,18}')
