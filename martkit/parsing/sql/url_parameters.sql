WITH views AS (
    SELECT DISTINCT view_id, split_part(url, '#', 1) AS address FROM page_views
), queries AS (
    SELECT view_id,
           list_filter(string_split(address[instr(address, '?') + 1:], '&'), lambda p: p != '')
               AS pieces
    FROM views WHERE contains(address, '?')
), parameters AS (
    SELECT view_id, unnest(range(len(pieces)))::INT AS place, unnest(pieces) AS piece FROM queries
)
SELECT view_id, place, string_split(piece, '=')[1] AS param_name,
       if(contains(piece, '='), piece[instr(piece, '=') + 1:], NULL) AS param_value,
       place = max(place) OVER (PARTITION BY view_id, string_split(piece, '=')[1]) AS effective
FROM views LEFT JOIN parameters USING (view_id)
