SELECT page_key, count(*) AS n_present, count(*) FILTER (kind = 'string') AS n_string,
       count(*) FILTER (kind = 'list') AS n_list,
       count(*) FILTER (kind IN ('number', 'boolean', 'object')) AS n_other,
       (SELECT count(*) FROM wiki_pages) - count(kind) AS n_null
FROM {{page_cells}}
GROUP BY page_key
