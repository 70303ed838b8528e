SELECT coalesce(kind, 'missing') AS value_kind, barred AS language, count(*) AS n_films
FROM {{joined_pairs}} AS pairs
LEFT JOIN {{page_cells}} AS cells
    ON cells.page_pos = pairs.page_pos AND page_key = 'Language' AND strings IS NOT NULL
WHERE NOT false_match
GROUP BY kind, strings, barred
