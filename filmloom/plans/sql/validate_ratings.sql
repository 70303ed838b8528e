SELECT user_id, movie_id, rating, epoch_s,
       CASE WHEN epoch_s BETWEEN 1 AND 4102444799
            THEN make_timestamp(epoch_s * 1000000) END AS rated_at,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN movie_id IS NULL THEN 'no_film'
            WHEN rating IS NULL OR rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
                THEN 'bad_rating'
            WHEN rated_at IS NULL THEN 'bad_time'
            ELSE 'ok' END AS verdict
FROM ratings
