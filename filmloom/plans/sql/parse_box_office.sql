SELECT page_pos, raw_text, dollars AS box_office
FROM wiki_pages
LEFT JOIN (SELECT * FROM {{dollar_amounts}} WHERE field = 'box_office') USING (page_pos)
