SELECT url,
       CASE WHEN update_id IS NULL THEN 'base'
            WHEN count(page_pos) OVER (PARTITION BY url) > 0 THEN 'updated'
            ELSE 'inserted' END AS origin,
       update_id, fetched_at, page_json
FROM {{page_versions}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, update_id DESC NULLS LAST, page_pos)
