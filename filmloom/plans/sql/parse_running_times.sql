WITH times AS (
    SELECT *, regexp_extract_all(found, '\d+')::DOUBLE[] AS numbers
    FROM {{leftmost_matches}} WHERE field = 'running_time'
)
SELECT page_pos, raw_text,
       CASE WHEN form = 'hours' THEN 60 * numbers[1] + coalesce(numbers[2], 0)
            WHEN form = 'minutes' THEN numbers[1]
            WHEN raw_text IS NOT NULL THEN 0 END AS running_time
FROM wiki_pages LEFT JOIN times USING (page_pos)
