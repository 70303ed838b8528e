-- The film table, with the position of each film's catalogue row.
SELECT row_pos, imdb_id, kaggle_id, title_kaggle AS title, original_title, tagline,
       belongs_to_collection, url AS wikipedia_url, imdb_link,
       if(runtime = 0, running_time, runtime) AS runtime,
       if(budget_kaggle = 0, budget_wiki, budget_kaggle) AS budget,
       if(revenue = 0, box_office, revenue) AS revenue,
       release_date_kaggle AS release_date, popularity, vote_average, vote_count, genres,
       original_language, overview, spoken_languages, country, production_companies,
       production_countries, distributor, producers, director, starring, cinematography, editors,
       writers, composers, based_on
FROM {{joined_pairs}}
WHERE NOT false_match
