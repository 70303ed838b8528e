WITH counts AS (
    SELECT page_key, count(page_pos) AS n_old, count(update_id) AS n_new,
           (SELECT count(*) FROM wiki_pages) AS all_old,
           (SELECT count(DISTINCT update_id) FROM wiki_updates) AS all_new
    FROM (FROM {{page_cells}} UNION ALL BY NAME FROM {{fetched_cells}})
    WHERE kind IS NOT NULL
    GROUP BY page_key
)
SELECT page_key, n_old, n_new, n_old / greatest(all_old, 1) AS share_old,
       n_new / greatest(all_new, 1) AS share_new,
       CASE WHEN n_old = 0 THEN 'new' WHEN n_new = 0 THEN 'gone'
            WHEN (10 * n_old > all_old) != (10 * n_new > all_new) THEN 'crossed'
            ELSE 'stable' END AS drift
FROM counts
