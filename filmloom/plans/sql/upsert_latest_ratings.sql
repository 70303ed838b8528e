SELECT user_id, movie_id, rating, epoch_s, received_on
FROM {{valid_ratings}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY epoch_s DESC, received_on DESC, rating DESC)
