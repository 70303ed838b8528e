WITH cells AS (
    SELECT row_pos, column_name, nullif(text, '') AS raw_value
    FROM (SELECT * REPLACE (id::VARCHAR AS id) FROM film_metadata WHERE adult = 'False')
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        id, budget, vote_count, popularity, runtime, revenue, vote_average, release_date))
)
SELECT row_pos, column_name, raw_value
FROM cells
WHERE CASE WHEN raw_value IS NULL THEN column_name IN ('id', 'budget')
           WHEN column_name = 'id' THEN false
           WHEN column_name IN ('budget', 'vote_count')
               THEN NOT regexp_full_match(raw_value, '-?[0-9]{1,18}')
           WHEN column_name = 'release_date'
               THEN NOT regexp_full_match(raw_value, '\d{4}-\d\d-\d\d')
                    OR raw_value LIKE '0000%' OR try_cast(raw_value AS DATE) IS NULL
           ELSE NOT regexp_full_match(raw_value, '-?[0-9]{1,18}(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?')
      END
