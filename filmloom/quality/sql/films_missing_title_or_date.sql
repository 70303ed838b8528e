SELECT row_pos, imdb_id, coalesce(title_kaggle, '') = '' AS no_title,
       release_date_kaggle IS NULL AS no_date, title_wiki, release_date_wiki
FROM {{joined_pairs}}
WHERE no_title OR no_date
