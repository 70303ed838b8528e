SELECT entry_name AS genre, year(release_date)::INT AS release_year, count(*) AS n_films,
       sum(budget) AS total_budget, sum(revenue) AS total_revenue,
       median(revenue / budget) AS median_return
FROM {{distinct_films}} JOIN {{film_attributes}} USING (kaggle_id)
WHERE attribute = 'genres' AND release_date IS NOT NULL AND budget > 0 AND revenue > 0
GROUP BY ALL
