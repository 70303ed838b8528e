SELECT * FROM {{reconciled_rows}} QUALIFY row_pos = min(row_pos) OVER (PARTITION BY kaggle_id)
