WITH roles(credit_role, field) AS (VALUES
    ('director', 'Director'), ('producers', 'Producer(s)'), ('writers', 'Writer(s)'),
    ('starring', 'Starring'), ('cinematography', 'Cinematography'), ('editors', 'Editor(s)'),
    ('composers', 'Composer(s)')
), names AS (
    SELECT imdb_id, credit_role, unnest(range(len(strings))) AS place,
           regexp_replace(unnest(strings), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS person
    FROM {{select_film_pages}} JOIN {{page_fields}} USING (page_pos) JOIN roles USING (field)
    WHERE verdict = 'kept' AND imdb_id IS NOT NULL
)
SELECT imdb_id, credit_role, person,
       (row_number() OVER (PARTITION BY imdb_id, credit_role ORDER BY min(place)))::INT AS billing
FROM names
WHERE left(person, 1) NOT IN ('', '(', '[')
GROUP BY imdb_id, credit_role, person
