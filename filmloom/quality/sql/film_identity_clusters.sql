WITH RECURSIVE links(one, other) AS (
    SELECT 'id:' || id, 'imdb:' || imdb_id
    FROM (FROM film_metadata UNION ALL BY NAME FROM metadata_updates)
    WHERE regexp_full_match(imdb_id, 'tt[0-9]{7,}')
    UNION
    SELECT 'url:' || url,
           'imdb:' || nullif(regexp_extract(try(page_json ->> '$.imdb_link'), 'tt[0-9]{7,}'), '')
    FROM {{page_versions}}
    WHERE try(json_type(page_json, '$.imdb_link')) = 'VARCHAR'
), steps AS (
    SELECT unnest([one, other]) AS origin, unnest([other, one]) AS target
    FROM links WHERE one IS NOT NULL AND other IS NOT NULL
), reached(identifier, target) AS (
    SELECT origin, origin FROM steps
    UNION
    SELECT identifier, steps.target FROM reached JOIN steps ON steps.origin = reached.target
)
SELECT identifier, min(target) AS cluster_id, count(DISTINCT target) AS cluster_size
FROM reached
GROUP BY identifier
