WITH texts AS (
    SELECT row_pos, id, nullif(COLUMNS(* EXCLUDE (row_pos, id)), '') AS "\0"
    FROM film_metadata
    WHERE adult = 'False' AND row_pos NOT IN (SELECT row_pos FROM {{failing_metadata_values}})
)
SELECT row_pos, id AS kaggle_id, imdb_id, title, original_title, tagline, overview,
       original_language, belongs_to_collection, genres, spoken_languages, production_companies,
       production_countries, coalesce(video = 'True', false) AS video,
       try_cast(budget AS BIGINT) AS budget, try_cast(revenue AS DOUBLE) AS revenue,
       try_cast(runtime AS DOUBLE) AS runtime, try_cast(popularity AS DOUBLE) AS popularity,
       try_cast(vote_average AS DOUBLE) AS vote_average, try_cast(vote_count AS BIGINT) AS vote_count,
       try_cast(release_date AS DATE) AS release_date
FROM texts
