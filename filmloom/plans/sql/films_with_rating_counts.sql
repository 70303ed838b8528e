SELECT imdb_id, kaggle_id, title, coalesce(COLUMNS('^rating_.*'), 0) AS "\0"
FROM {{reconcile_films}} LEFT JOIN {{half_star_counts}} ON movie_id = kaggle_id
