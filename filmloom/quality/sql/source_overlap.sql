SELECT imdb_id,
       CASE WHEN page_pos IS NULL THEN 'metadata_only'
            WHEN count(row_pos) = 0 THEN 'pages_only' ELSE 'both' END AS found_in,
       page_pos, count(row_pos) AS n_metadata_rows
FROM {{clean_wiki_films}} FULL JOIN {{clean_metadata}} USING (imdb_id)
WHERE imdb_id IS NOT NULL
GROUP BY imdb_id, page_pos
