WITH examined AS (
    SELECT pages.page_pos, nullif(regexp_extract(link.string, 'tt[0-9]{7}'), '') AS imdb_id,
           CASE WHEN record IS NULL THEN 'broken'
                WHEN NOT list_has_any(map_keys(record), ['Director', 'Directed by'])
                    THEN 'no_director'
                WHEN NOT map_contains(record, 'imdb_link') THEN 'no_link'
                WHEN map_contains(record, 'No. of episodes') THEN 'series' END AS objection
    FROM {{page_records}} AS pages
    LEFT JOIN {{page_cells}} AS link ON link.page_pos = pages.page_pos AND page_key = 'imdb_link'
)
SELECT page_pos, imdb_id,
       coalesce(objection, if(page_pos = min(page_pos) OVER (PARTITION BY imdb_id, objection),
                              'kept', 'duplicate')) AS verdict
FROM examined
