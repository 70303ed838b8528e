WITH rated AS (
    SELECT movie_id AS kaggle_id, count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating
    FROM {{counted_ratings}} GROUP BY movie_id HAVING n_ratings >= 20
)
SELECT entry_name AS genre,
       (row_number() OVER (PARTITION BY entry_name
                           ORDER BY mean_rating DESC, n_ratings DESC, kaggle_id))::INT AS place,
       kaggle_id, title, n_ratings, mean_rating
FROM {{distinct_films}} JOIN {{film_attributes}} USING (kaggle_id) JOIN rated USING (kaggle_id)
WHERE attribute = 'genres'
QUALIFY place <= 10
