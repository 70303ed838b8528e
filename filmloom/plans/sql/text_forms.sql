-- The patterns that the plain text of each free-text field is matched with.
WITH months(names) AS (
    SELECT string_agg(monthname(make_date(2000, number, 1)), '|') FROM range(1, 13) AS _(number)
), forms(fields, priority, form, pattern) AS (VALUES
    (['box_office', 'budget'], 1, 'word', '(?i)(\$\s*\d+\.?\d*\s*[mb]illi?on)'),
    (['box_office', 'budget'], 2, 'digit', '(\$\s*\d{1,3}(?:[,.]\d{3})+)(?:[^\t]|$)'),
    (['release_date'], 1, 'full', '((?:MONTH)\s[123]\d,\s\d{4})'),
    (['release_date'], 2, 'numeric', '(\d{4}.[01]\d.[123]\d)'),
    (['release_date'], 3, 'month', '((?:MONTH)\s\d{4})'),
    (['release_date'], 4, 'year', '(\d{4})'),
    (['running_time'], 1, 'hours', '(\d+\s*ho?u?r?s?\s*\d*)'),
    (['running_time'], 2, 'minutes', '(\d+\s*m)')
)
SELECT unnest(fields) AS field, priority, form,
       replace(pattern, 'MONTH', (SELECT names FROM months)) AS pattern
FROM forms
