SELECT page_pos, page_key, coalesce(barred, json(cell)::VARCHAR) AS cell
FROM {{page_cells}}
WHERE kind IS NOT NULL
