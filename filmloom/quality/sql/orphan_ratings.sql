WITH pairs AS {{joined_pairs}}, cleaned AS {{clean_metadata}}
SELECT movie_id,
       CASE WHEN movie_id IN (SELECT kaggle_id FROM pairs) THEN 'false_match'
            WHEN movie_id IN (SELECT kaggle_id FROM cleaned) THEN 'no_page'
            WHEN movie_id IN (SELECT id FROM film_metadata) THEN 'rejected'
            ELSE 'unknown_id' END AS reason,
       count(*) AS n_ratings
FROM ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT kaggle_id FROM pairs WHERE NOT false_match)
GROUP BY movie_id
