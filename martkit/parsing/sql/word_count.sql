SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM chat_lines)
GROUP BY word
