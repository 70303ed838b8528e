SELECT page_pos, page_key, kind AS value_kind,
       if(kind = 'list', json_array_length(cell), NULL)::INT AS n_elements, spaced AS joined_text
FROM {{page_cells}}
WHERE page_key IN ('Box office', 'Budget', 'Release date', 'Running time') AND kind != 'string'
