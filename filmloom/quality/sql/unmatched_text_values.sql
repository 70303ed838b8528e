SELECT page_pos, field, raw_text, tested_text
FROM {{leftmost_matches}}
WHERE raw_text IS NOT NULL AND form IS NULL
