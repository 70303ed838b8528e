SELECT movie_id, count(*) AS approx_ratings, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
QUALIFY approx_ratings >= 0.0015::DOUBLE * n_total
