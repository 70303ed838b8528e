WITH rated AS (
    SELECT movie_id AS kaggle_id, count(*) AS n, sum(rating) AS stars
    FROM {{counted_ratings}} GROUP BY movie_id
)
SELECT person AS director, count(*) AS n_films, min(release_date) AS first_release,
       max(release_date) AS last_release, sum(revenue) AS total_revenue,
       coalesce(sum(n), 0)::BIGINT AS n_ratings, sum(stars) / sum(n) AS mean_rating
FROM {{distinct_films}} JOIN {{film_credits}} USING (imdb_id) LEFT JOIN rated USING (kaggle_id)
WHERE credit_role = 'director'
GROUP BY person
