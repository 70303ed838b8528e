-- Every old and fetched page that has an address.
SELECT *, try(page_json ->> '$.url') AS url
FROM (FROM wiki_pages UNION ALL BY NAME FROM wiki_updates)
WHERE try(json_type(page_json, '$.url')) = 'VARCHAR'
