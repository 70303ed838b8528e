SELECT 'corrupt_metadata_rows' AS check_name, count(*) AS n_findings FROM {{corrupt_metadata_rows}}
UNION ALL SELECT 'metadata_cast_failures', count(*) FROM {{metadata_cast_failures}}
UNION ALL SELECT 'non_string_cells', count(*) FROM {{non_string_cells}}
UNION ALL SELECT 'unmatched_text_values', count(*) FROM {{unmatched_text_values}}
UNION ALL SELECT 'title_mismatches', count(*) FROM {{title_mismatches}}
UNION ALL SELECT 'films_missing_title_or_date', count(*) FROM {{films_missing_title_or_date}}
UNION ALL SELECT 'false_matches', count(*) FROM {{false_matches}}
UNION ALL SELECT 'prune_sparse_fields', count(*) FROM {{prune_sparse_fields}} WHERE NOT kept
UNION ALL SELECT 'constant_columns', count(*) FROM {{constant_columns}} WHERE is_constant
UNION ALL SELECT 'validate_ratings', count(*) FROM {{validate_ratings}} WHERE verdict != 'ok'
