-- One row per page and key. The kind is null for JSON null.
WITH entries AS (
    SELECT page_pos, unnest(map_keys(record)) AS page_key, unnest(map_values(record)) AS cell
    FROM {{page_records}}
)
SELECT page_pos, page_key, cell,
       CASE json_type(cell) WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list'
            WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean'
            ELSE if(cell IS NULL, NULL, 'number') END AS kind,
       if(kind = 'string', cell ->> '$', NULL) AS string,
       CASE kind WHEN 'string' THEN [string]
            WHEN 'list' THEN [json_extract_string(item, '$') FOR item IN json_extract(cell, '$[*]')
                              IF json_type(item) = 'VARCHAR'] END AS strings,
       if(len(strings) = 0, '', array_to_string(strings, '|')) AS barred,
       if(len(strings) = 0, '', array_to_string(strings, ' ')) AS spaced
FROM entries
