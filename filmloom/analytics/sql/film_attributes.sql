WITH literals AS (
    SELECT kaggle_id, attribute,
           regexp_extract_all(literal, '''name'': (''[^'']*''|"[^"]*")', 1) AS quoted
    FROM {{catalogue_films}}
    UNPIVOT (literal FOR attribute IN (
        genres, production_companies, production_countries, spoken_languages, belongs_to_collection))
), entries AS (
    SELECT kaggle_id, attribute, unnest(quoted)[2:-2] AS entry_name,
           unnest(range(len(quoted))) AS place
    FROM literals
)
SELECT kaggle_id, attribute,
       (row_number() OVER (PARTITION BY kaggle_id, attribute ORDER BY min(place)))::INT AS entry_no,
       entry_name
FROM entries
WHERE entry_name != ''
GROUP BY kaggle_id, attribute, entry_name
