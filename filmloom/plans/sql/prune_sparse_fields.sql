WITH kept AS (SELECT * FROM {{select_film_pages}} WHERE verdict = 'kept'),
titles AS (SELECT page_pos, title_key AS field FROM {{fold_alternate_titles}}),
fields AS (
    SELECT page_pos, field, kind IS NOT NULL AS filled
    FROM {{page_fields}} ANTI JOIN titles USING (page_pos, field)
    UNION SELECT page_pos, 'alt_titles', true FROM titles
    UNION SELECT page_pos, 'imdb_id', imdb_id IS NOT NULL FROM kept
)
SELECT field, count(*) FILTER (filled) AS n_filled,
       (SELECT count(*) FROM kept) - n_filled AS n_null,
       10 * (SELECT count(*) FROM kept) - 10 * n_filled < 9 * (SELECT count(*) FROM kept) AS kept
FROM fields SEMI JOIN kept USING (page_pos)
GROUP BY field
