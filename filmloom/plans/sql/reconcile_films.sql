SELECT * EXCLUDE (row_pos) FROM {{reconciled_rows}}
