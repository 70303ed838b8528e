SELECT row_pos, page_pos, imdb_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle
FROM {{joined_pairs}}
WHERE false_match
