SELECT page_pos, field, page_key AS source_key, n_sources::INT AS n_sources, barred AS cell
FROM {{page_fields}}
WHERE priority IS NOT NULL
