SELECT page_pos, field, raw_text,
       try_cast(replace(regexp_extract(found, '[\d.,]+'), ',', '') AS DOUBLE)
           * CASE WHEN form = 'digit' THEN 1 WHEN found ILIKE '%b%' THEN 1e9 ELSE 1e6 END AS dollars
FROM {{leftmost_matches}}
