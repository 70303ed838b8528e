SELECT (row_number() OVER (ORDER BY page_pos, row_pos))::INT AS place, page_pos, row_pos,
       title_wiki, title_kaggle
FROM {{joined_pairs}}
QUALIFY place <= 50
