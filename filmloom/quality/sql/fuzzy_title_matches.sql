WITH pages AS (
    SELECT page_pos, max(string) FILTER (page_key = 'title') AS title,
           max(try_cast(cell AS DOUBLE)) FILTER (page_key = 'year' AND kind = 'number') AS made_in
    FROM {{page_cells}} JOIN {{select_film_pages}} USING (page_pos)
    WHERE imdb_id IS NULL
    GROUP BY page_pos
), titles AS (
    -- Each letter is replaced by the plain one that equals it but for its accent, if there is one.
    SELECT *, regexp_replace(lower(strip_accents(title)), '[^\pL\p{Nd}]', '', 'g') AS plain,
           list_distinct([plain[place:place + 2] FOR place IN range(1, length(plain) - 1)]) AS grams
    FROM (FROM pages WHERE made_in = floor(made_in)
          UNION ALL BY NAME
          SELECT row_pos, title, year(release_date) AS made_in FROM {{clean_metadata}})
)
SELECT page.page_pos, film.row_pos, page.title AS title_wiki, film.title AS title_kaggle,
       len(list_intersect(page.grams, film.grams))
           / nullif(len(list_distinct(page.grams || film.grams)), 0) AS similarity
FROM titles AS page JOIN titles AS film ON abs(page.made_in - film.made_in) <= 1
WHERE page.page_pos IS NOT NULL AND film.row_pos IS NOT NULL AND similarity >= 0.6
