SELECT * FROM {{clean_metadata}} QUALIFY row_pos = min(row_pos) OVER (PARTITION BY kaggle_id)
