WITH distinct_values AS (
    SELECT DISTINCT column_name, text, is_row
    FROM (SELECT COLUMNS(*)::VARCHAR AS "\0", true AS is_row FROM {{join_sources}}
          UNION ALL BY NAME SELECT NULL AS is_row)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
SELECT column_name, count(is_row) = 1 AS is_constant, is_constant AND count(text) = 0 AS all_null
FROM distinct_values
GROUP BY column_name
