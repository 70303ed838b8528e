WITH versions AS (FROM film_metadata UNION ALL BY NAME FROM metadata_updates)
SELECT id,
       CASE WHEN update_id IS NULL THEN 'base'
            WHEN count(row_pos) OVER (PARTITION BY id) > 0 THEN 'updated'
            ELSE 'inserted' END AS origin,
       update_id, fetched_at, * EXCLUDE (id, update_id, fetched_at, row_pos)
FROM versions
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, update_id DESC NULLS LAST, row_pos)
