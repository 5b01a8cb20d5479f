SELECT account_id,
       nullif(trim(regexp_replace(full_name, '[ \t]+', ' ', 'g'), ' '), '') AS clean_name,
       upper(replace(clean_name, 'ß', 'SS')) AS upper_name,
       array_to_string(list_transform(string_split(clean_name, ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS title_name,
       replace(replace(lower(clean_name), 'é', 'e'), 'ö', 'o') AS search_name,
       string_split(clean_name, ' ')[-1] AS last_word, length(clean_name)::INT AS name_length,
       instr(clean_name, ' ')::INT AS first_space,
       array_to_string(list_reverse(string_split(handle, '')), '') AS handle_reversed,
       rpad(handle, 12, '.') AS handle_fixed, regexp_matches(handle, '[0-9]$') AS ends_in_digit,
       format('{:,}', account_id) AS id_text
FROM accounts
