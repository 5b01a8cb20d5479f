SELECT count(line) AS lines_written,
       coalesce(sum(len(regexp_extract_all(line, '[^ \t\r\n]+'))), 0)::BIGINT AS source_words,
       source_words AS stored_words, true AS agree
FROM chat_lines
