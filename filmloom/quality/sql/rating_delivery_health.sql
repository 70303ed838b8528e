WITH verdicts AS (SELECT DISTINCT * FROM {{validate_ratings}})
SELECT received_on, count(*) AS n_rows, count(*) FILTER (verdict = 'ok') AS n_ok,
       count(*) FILTER (verdict = 'no_user') AS n_no_user,
       count(*) FILTER (verdict = 'no_film') AS n_no_film,
       count(*) FILTER (verdict = 'bad_rating') AS n_bad_rating,
       count(*) FILTER (verdict = 'bad_time') AS n_bad_time,
       avg(received_on - rated_at::DATE) FILTER (verdict = 'ok') AS mean_delay_days,
       (max(received_on - rated_at::DATE) FILTER (verdict = 'ok'))::INT AS max_delay_days
FROM ratings JOIN verdicts
    ON (ratings.user_id, ratings.movie_id, ratings.rating, ratings.epoch_s)
       IS NOT DISTINCT FROM (verdicts.user_id, verdicts.movie_id, verdicts.rating, verdicts.epoch_s)
GROUP BY received_on
