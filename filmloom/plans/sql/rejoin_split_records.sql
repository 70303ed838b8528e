WITH neighbours AS (
    SELECT lag(film_metadata) OVER (ORDER BY row_pos) AS head, film_metadata AS tail
    FROM film_metadata
)
SELECT head.row_pos, tail.row_pos AS tail_pos, head.adult, head.belongs_to_collection, head.budget,
       head.genres, head.id, head.imdb_id, head.original_language, head.original_title,
       concat_ws(chr(10), head.overview, tail.adult) AS overview,
       tail.belongs_to_collection AS popularity, tail.budget AS production_companies,
       tail.genres AS production_countries, id_text AS release_date, tail.imdb_id AS revenue,
       tail.original_language AS runtime, tail.original_title AS spoken_languages,
       tail.overview AS tagline, tail.popularity AS title, tail.production_companies AS video,
       tail.production_countries AS vote_average, tail.release_date AS vote_count
FROM neighbours LEFT JOIN metadata_id_texts AS texts ON texts.row_pos = tail.row_pos
WHERE head.adult IN ('True', 'False') AND coalesce(tail.adult, '') NOT IN ('True', 'False')
  AND coalesce(head.popularity, head.production_companies, head.production_countries,
               head.release_date, head.revenue, head.runtime, head.spoken_languages, head.tagline,
               head.title, head.video, head.vote_average, head.vote_count) IS NULL
  AND coalesce(tail.revenue, tail.runtime, tail.spoken_languages, tail.tagline, tail.title,
               tail.video, tail.vote_average, tail.vote_count) IS NULL
