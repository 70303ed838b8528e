SELECT page_pos, raw_text, dollars AS budget
FROM wiki_pages LEFT JOIN (SELECT * FROM {{dollar_amounts}} WHERE field = 'budget') USING (page_pos)
