WITH versions AS (
    SELECT DISTINCT * FROM metadata_updates
    UNION ALL BY NAME
    SELECT * EXCLUDE (row_pos) FROM film_metadata QUALIFY row_pos = min(row_pos) OVER (PARTITION BY id)
)
SELECT update_id, column_name, id, fetched_at, lag(text) OVER history AS old_value, text AS new_value
FROM versions
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (update_id, id, fetched_at))))
WHERE id IS NOT NULL
WINDOW history AS (PARTITION BY id, column_name ORDER BY fetched_at NULLS FIRST, update_id NULLS FIRST)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
