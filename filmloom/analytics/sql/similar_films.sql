WITH likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n_likes
    FROM ratings
    WHERE rating BETWEEN 4 AND 5 AND user_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY user_id, movie_id
), pairs AS (
    SELECT one.movie_id, other.movie_id AS other_movie_id, count(*) AS n_shared,
           count(*) / (one.n_likes + other.n_likes - count(*)) AS similarity
    FROM likes AS one JOIN likes AS other USING (user_id)
    WHERE one.movie_id != other.movie_id
    GROUP BY one.movie_id, other.movie_id, one.n_likes, other.n_likes
    HAVING n_shared >= 3
)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id))::INT
           AS place,
       other_movie_id, n_shared, similarity
FROM pairs
QUALIFY place <= 10
