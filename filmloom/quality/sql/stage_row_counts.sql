WITH verdicts AS {{select_film_pages}}, pairs AS {{joined_pairs}}
SELECT 1 AS stage_no, 'pages_raw' AS stage, count(*) AS n_rows FROM wiki_pages
UNION ALL SELECT 2, 'pages_with_keys', count(*) FROM verdicts
    WHERE verdict IN ('series', 'duplicate', 'kept')
UNION ALL SELECT 3, 'pages_without_series', count(*) FROM verdicts
    WHERE verdict IN ('duplicate', 'kept')
UNION ALL SELECT 4, 'pages_unique', count(*) FROM verdicts WHERE verdict = 'kept'
UNION ALL SELECT 5, 'metadata_raw', count(*) FROM film_metadata
UNION ALL SELECT 6, 'metadata_clean', count(*) FROM {{clean_metadata}}
UNION ALL SELECT 7, 'joined', count(*) FROM pairs
UNION ALL SELECT 8, 'reconciled', count(*) FROM pairs WHERE NOT false_match
UNION ALL SELECT 9, 'ratings_raw', count(*) FROM ratings
