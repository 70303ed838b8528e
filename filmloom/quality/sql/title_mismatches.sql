SELECT row_pos, imdb_id, title_wiki, title_kaggle
FROM {{joined_pairs}}
WHERE title_wiki IS NULL OR title_kaggle IS NULL OR title_wiki != title_kaggle
