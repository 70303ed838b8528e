SELECT year(release_date_wiki)::INT AS wiki_year, year(release_date_kaggle)::INT AS kaggle_year,
       count(*) AS n_films, count(*) FILTER (release_date_wiki = release_date_kaggle) AS n_same_day
FROM {{joined_pairs}}
WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
GROUP BY ALL
