SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value NULLS LAST)
           AS place,
       raw_value, count(*) AS n_rows
FROM film_metadata
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (adult, video, original_language))
GROUP BY column_name, raw_value
