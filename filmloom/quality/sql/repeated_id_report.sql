WITH candidates AS (
    SELECT row_pos, id::VARCHAR AS id, imdb_id, row(*COLUMNS(* EXCLUDE (row_pos))) AS version
    FROM film_metadata WHERE adult = 'False'
)
SELECT id_column, id_value, count(*) AS n_rows, count(DISTINCT version) AS n_versions,
       min(row_pos) AS first_row_pos
FROM candidates UNPIVOT (id_value FOR id_column IN (id, imdb_id))
WHERE id_value != ''
GROUP BY ALL
HAVING n_rows > 1
