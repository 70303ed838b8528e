SELECT * EXCLUDE (verdict) FROM {{typed_pages}} WHERE verdict = 'kept'
