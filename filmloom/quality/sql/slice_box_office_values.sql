SELECT row_number() OVER (ORDER BY page_pos) - 1 AS row_no, page_pos, spaced AS raw_text
FROM {{page_cells}}
WHERE page_key = 'Box office' AND kind IS NOT NULL
QUALIFY row_no = 33
