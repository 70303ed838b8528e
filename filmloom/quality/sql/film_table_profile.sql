WITH films AS {{reconcile_films}},
types AS (
    SELECT column_name,
           if(column_name IN ('country', 'distributor', 'producers', 'director', 'starring',
                              'cinematography', 'editors', 'writers', 'composers', 'based_on'),
              'array<string>', replace(lower(type), 'varchar', 'string')) AS data_type
    FROM (SELECT typeof(any_value(COLUMNS(*))) AS "\0" FROM films)
    UNPIVOT (type FOR column_name IN (COLUMNS(*)))
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM films) UNPIVOT (text FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, data_type, count(text) AS n_filled,
       (SELECT count(*) FROM films) - count(text) AS n_null,
       count(*) FILTER (text = '') AS n_empty
FROM types LEFT JOIN cells USING (column_name)
GROUP BY column_name, data_type
