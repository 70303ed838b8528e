SELECT kaggle_id, title, vote_average, count(rating) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       stddev_samp(rating) AS std_rating, median(rating) AS median_rating
FROM {{catalogue_films}} LEFT JOIN {{counted_ratings}} ON movie_id = kaggle_id
GROUP BY ALL
