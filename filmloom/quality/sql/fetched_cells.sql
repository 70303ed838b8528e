-- The cells of the fetched pages, each update once.
WITH wiki_pages AS (SELECT DISTINCT update_id AS page_pos, page_json FROM wiki_updates)
SELECT * RENAME (page_pos AS update_id) FROM {{page_cells}}
