-- Each free text with the form that matches furthest to the left, if any, and what it matches.
SELECT page_pos, texts.field, raw_text, tested_text, form,
       regexp_replace(regexp_extract(plain, pattern, 1), '\s', ' ', 'g') AS found
FROM {{free_texts}} AS texts
LEFT JOIN {{text_forms}} AS forms ON forms.field = texts.field AND regexp_matches(plain, pattern)
QUALIFY 1 = row_number() OVER (
    PARTITION BY page_pos, texts.field
    ORDER BY length(regexp_extract(plain, '^((?s:.*?))' || pattern, 1)), priority)
