WITH cells AS (
    SELECT column_name, text, flag
    FROM (SELECT * EXCLUDE (row_pos, id), adult AS flag FROM film_metadata
          UNION ALL BY NAME SELECT NULL AS flag)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (flag))))
), sets AS (
    SELECT 'all' AS row_set, column_name, text FROM cells
    UNION ALL SELECT 'not_adult', column_name, if(flag = 'False', text, NULL) FROM cells
)
SELECT row_set, column_name, count(nullif(text, '')) AS n_values,
       count(*) FILTER (text IN ('True', 'False')) AS n_boolean,
       count(*) FILTER (regexp_full_match(text, '-?[0-9]{1,18}')) AS n_integer,
       count(*) FILTER (regexp_full_match(text, '-?[0-9]{1,18}(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?'))
           AS n_number,
       count(try_cast(text AS DATE))
           FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text NOT LIKE '0000%') AS n_date,
       CASE WHEN n_values = 0 THEN 'text' WHEN n_boolean = n_values THEN 'boolean'
            WHEN n_integer = n_values THEN 'integer' WHEN n_number = n_values THEN 'number'
            WHEN n_date = n_values THEN 'date' ELSE 'text' END AS inferred_type
FROM sets
GROUP BY row_set, column_name
