WITH cells AS (
    SELECT 'user_data' AS table_name, column_name, cell FROM user_data UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file, source_row, delivered_on))))
    UNION ALL
    SELECT 'user_credit_card', column_name, cell FROM user_credit_card UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file, source_row, delivered_on))))
    UNION ALL
    SELECT 'user_job', column_name, cell FROM user_job UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file, source_row, delivered_on))))
)
SELECT table_name, column_name, count(*) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY frequency DESC, cell) AS top_value, max(frequency) AS top_count
FROM (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS frequency FROM cells
)
GROUP BY ALL
