WITH ids AS (
    SELECT regexp_extract(string, 'tt[0-9]{7,}') AS full_id
    FROM {{page_cells}} WHERE page_key = 'imdb_link'
)
SELECT full_id[1:9] AS imdb_id, count(*) AS n_pages, count(DISTINCT full_id) AS n_full_ids,
       string_agg(DISTINCT full_id, '|' ORDER BY full_id) AS full_ids, n_full_ids > 1 AS collides
FROM ids
GROUP BY imdb_id
HAVING max(length(full_id)) > 9
