-- Every page with its keys and values; the record of a broken page is null.
SELECT page_pos, page_json,
       CASE WHEN try(json_type(page_json)) = 'OBJECT'
            THEN try(page_json::JSON::MAP(VARCHAR, JSON)) END AS record
FROM wiki_pages
