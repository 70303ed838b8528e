WITH files AS (
    SELECT 'ratings' AS feed, *, ['userId', 'movieId', 'rating', 'timestamp'] AS expected
    FROM ratings_files
    UNION ALL
    SELECT 'metadata', *, (SELECT list(column_name) FROM (DESCRIBE film_metadata)
                           WHERE column_name != 'row_pos')
    FROM metadata_files
), headers AS (
    SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines,
           [line FOR line IN lines IF line != ''] AS filled_lines,
           [regexp_replace(name, '^"(.*)"$', '\1')
            FOR name IN coalesce(split(filled_lines[1], ','), [])] AS names,
           [name FOR name IN expected IF name NOT IN names] AS absent,
           list_distinct([name FOR name IN names IF name NOT IN expected]) AS extra
    FROM files
)
SELECT feed, file_id, coalesce(array_to_string(list_sort(absent), '|'), '') AS missing,
       coalesce(array_to_string(list_sort(extra), '|'), '') AS unexpected, len(absent) = 0 AS usable
FROM headers
