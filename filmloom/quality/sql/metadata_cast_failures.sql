SELECT row_pos, column_name, if(raw_value IS NULL, 'missing', 'unreadable') AS problem, raw_value
FROM {{failing_metadata_values}}
