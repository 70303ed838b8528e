-- A complete rebuild, with the current pages and catalogue rows in place of the first download.
WITH page_order AS (
    SELECT url, row_number() OVER (ORDER BY min(page_pos) NULLS LAST, min(update_id)) AS page_pos
    FROM {{page_versions}} GROUP BY url
),
current_pages AS (SELECT page_pos, page_json FROM {{upsert_wiki_pages}} JOIN page_order USING (url)),
current_rows AS (SELECT id AS row_pos, * EXCLUDE (origin, update_id, fetched_at) FROM {{upsert_metadata}})
SELECT * FROM (
    WITH wiki_pages AS (FROM current_pages), film_metadata AS (FROM current_rows)
    SELECT * FROM {{reconcile_films}}
)
