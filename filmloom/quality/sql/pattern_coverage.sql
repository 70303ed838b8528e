WITH forms AS {{text_forms}}
SELECT field, form, count(plain) AS n_texts,
       count(*) FILTER (regexp_matches(plain, pattern)) AS n_matched
FROM forms LEFT JOIN {{free_texts}} USING (field)
GROUP BY field, form
UNION ALL
SELECT field, 'none', count(raw_text), count(raw_text) - count(form)
FROM (SELECT DISTINCT field FROM forms) LEFT JOIN {{leftmost_matches}} USING (field)
GROUP BY field
