SELECT user_id, source_file, source_row, column_name,
    lag(new_value) OVER history AS old_value, new_value
FROM user_data UNPIVOT INCLUDE NULLS (
    new_value FOR column_name
    IN (COLUMNS(* EXCLUDE (user_id, source_file, source_row, delivered_on)))
)
WHERE user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id, column_name ORDER BY source_file, source_row)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
