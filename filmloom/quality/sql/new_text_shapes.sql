SELECT page_key,
       regexp_replace(regexp_replace(spaced, '[A-Za-z]+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
       count(update_id) AS n_updates, min(update_id) AS first_update_id,
       arg_min(spaced, update_id) AS example
FROM (FROM {{page_cells}} UNION ALL BY NAME FROM {{fetched_cells}})
WHERE page_key IN ('Box office', 'Budget', 'Release date', 'Running time') AND spaced IS NOT NULL
GROUP BY page_key, shape
HAVING count(page_pos) = 0
