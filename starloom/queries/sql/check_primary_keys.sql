SELECT table_name, key_value, if(key_value IS NULL, 'null', 'repeated') AS problem,
    count(*) AS row_count, count(DISTINCT version) AS versions
FROM keyed_rows
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
