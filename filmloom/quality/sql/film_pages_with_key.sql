WITH cells AS {{page_cells}}
SELECT cells.page_pos, cells.page_key, urls.string AS url, json(cells.cell)::VARCHAR AS cell
FROM cells
JOIN {{select_film_pages}} AS pages ON pages.page_pos = cells.page_pos
LEFT JOIN cells AS urls ON urls.page_pos = cells.page_pos AND urls.page_key = 'url'
WHERE verdict IN ('kept', 'duplicate') AND cells.page_key IN ('Arabic', 'Romanized')
  AND cells.kind IS NOT NULL
