SELECT movie_id, date_trunc('month', rated_at)::DATE AS rated_month, count(*) AS n_ratings,
       avg(rating) AS mean_rating, (sum(count(*)) OVER so_far)::BIGINT AS total_ratings,
       sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_mean
FROM {{valid_ratings}}
GROUP BY movie_id, rated_month
WINDOW so_far AS (PARTITION BY movie_id ORDER BY rated_month)
