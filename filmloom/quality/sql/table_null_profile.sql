WITH columns AS (
    SELECT 'film_metadata' AS table_name, column_name, column_type FROM (DESCRIBE film_metadata)
    UNION ALL SELECT 'ratings', column_name, column_type FROM (DESCRIBE ratings)
), cells AS (
    SELECT 'film_metadata' AS table_name, column_name, text, true AS is_row
    FROM (SELECT COLUMNS(*)::VARCHAR FROM film_metadata)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ratings', column_name, if(text LIKE '%nan', NULL, text), true
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ratings)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, replace(lower(column_type), 'varchar', 'string') AS data_type,
       count(text) AS n_filled, count(is_row) - count(text) AS n_null,
       count(*) FILTER (text = '') AS n_empty
FROM columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
