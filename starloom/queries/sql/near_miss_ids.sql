SELECT child_table, child_column, dangling.key_value, row_count,
    min(known.key_value) AS suggested_value
FROM dangling_ids AS dangling JOIN known_ids AS known USING (child_column)
WHERE lower(trim(dangling.key_value, ' ')) = lower(trim(known.key_value, ' '))
GROUP BY ALL
HAVING count(*) = 1
