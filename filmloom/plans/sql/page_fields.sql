-- The cells of each page under their field's name, with only the winning spelling of each field.
WITH spellings(field, others) AS (VALUES
    ('Writer(s)', ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by']),
    ('Release date', ['Released', 'Release Date', 'Original release']),
    ('Producer(s)', ['Producer', 'Produced by']),
    ('Composer(s)', ['Theme music composer', 'Music by']),
    ('Production company(s)', ['Productioncompany ', 'Productioncompanies ']),
    ('Country', ['Country of origin']),
    ('Director', ['Directed by']),
    ('Distributor', ['Distributed by']),
    ('Editor(s)', ['Edited by']),
    ('Running time', ['Length'])
), priorities AS (
    SELECT field, unnest(others || [field]) AS page_key, unnest(range(len(others) + 1)) AS priority
    FROM spellings
)
SELECT cells.*, coalesce(priorities.field, page_key) AS field, priority,
       count(*) OVER rivals AS n_sources
FROM {{page_cells}} AS cells LEFT JOIN priorities USING (page_key)
WINDOW rivals AS (PARTITION BY page_pos, coalesce(priorities.field, page_key))
QUALIFY priority IS NOT DISTINCT FROM min(priority) OVER rivals
