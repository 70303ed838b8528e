-- One row per page and free-text field: the text as written, as tidied, and made plain for matching.
-- These regular expressions have no lookahead. The range pattern puts back the character after the
-- dash, and the plain text has a tab for a space before "million", which a pattern can then exclude.
WITH names(name, field) AS (VALUES
    ('box_office', 'Box office'), ('budget', 'Budget'),
    ('release_date', 'Release date'), ('running_time', 'Running time')
), texts AS (
    SELECT page_pos, name, spaced AS raw_text,
           regexp_replace(spaced, '\$.*[-—–]([^a-z]|$)', '$\1', 'g') AS upper_end,
           CASE name WHEN 'box_office' THEN upper_end
                WHEN 'budget' THEN regexp_replace(upper_end, '\[\d+\][\s\v\x85\pZ]*', '', 'g')
                ELSE spaced END AS tested_text
    FROM {{page_fields}} JOIN names USING (field)
)
SELECT page_pos, name AS field, raw_text, tested_text,
       regexp_replace(regexp_replace(tested_text, '[\t\v\x85\pZ]', ' ', 'g'),
                      '(?i)\s([mb]illion)', chr(9) || '\1', 'g') AS plain
FROM texts
