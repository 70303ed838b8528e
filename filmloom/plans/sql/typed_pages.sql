-- Every page with its verdict and typed columns.
WITH fields AS (
    SELECT page_pos, map(list(field), list(string)) AS strings, map(list(field), list(barred)) AS lists
    FROM {{page_fields}} GROUP BY page_pos
)
SELECT page_pos, verdict, imdb_id, strings['url'] AS url, strings['title'] AS title,
       strings['imdb_link'] AS imdb_link, box_office, budget, release_date, running_time,
       lists['Language'] AS language, lists['Production company(s)'] AS production_company,
       lists['Country'] AS country, lists['Distributor'] AS distributor,
       lists['Producer(s)'] AS producers, lists['Director'] AS director,
       lists['Starring'] AS starring, lists['Cinematography'] AS cinematography,
       lists['Editor(s)'] AS editors, lists['Writer(s)'] AS writers,
       lists['Composer(s)'] AS composers, lists['Based on'] AS based_on
FROM {{select_film_pages}}
JOIN fields USING (page_pos)
JOIN {{parse_box_office}} USING (page_pos)
JOIN {{parse_budget}} USING (page_pos)
JOIN {{parse_release_dates}} USING (page_pos)
JOIN {{parse_running_times}} USING (page_pos)
