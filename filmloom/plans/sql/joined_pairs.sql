-- All columns of both cleaned sources for each match.
SELECT *, coalesce(release_date_wiki > DATE '1996-01-01'
                   AND release_date_kaggle < DATE '1965-01-01', false) AS false_match
FROM (SELECT * RENAME (title AS title_wiki, budget AS budget_wiki, release_date AS release_date_wiki)
      FROM {{clean_wiki_films}})
JOIN (SELECT * RENAME (title AS title_kaggle, budget AS budget_kaggle,
                       release_date AS release_date_kaggle)
      FROM {{clean_metadata}}) USING (imdb_id)
