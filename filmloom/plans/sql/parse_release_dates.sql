SELECT page_pos, raw_text, form AS date_form,
       CASE WHEN regexp_extract(found, '\d{4}') = '0000' THEN NULL
            WHEN form = 'numeric'
                THEN try(make_date(found[1:4]::INT, found[6:7]::INT, found[9:10]::INT))
            ELSE try_strptime(found, ['%B %d, %Y', '%B %Y', '%Y'])::DATE END AS release_date
FROM wiki_pages
LEFT JOIN (SELECT * FROM {{leftmost_matches}} WHERE field = 'release_date') USING (page_pos)
