SELECT row_pos, adult, id, imdb_id, budget, title
FROM film_metadata
WHERE adult IS NULL OR adult NOT IN ('True', 'False')
