WITH cells (table_name, column_name, raw_value, is_count) AS (
    SELECT 'line_item_data_prices', 'quantity', quantity, true FROM line_item_data_prices
    UNION ALL SELECT 'order_data', 'estimated_arrival', estimated_arrival, true FROM order_data
    UNION ALL SELECT 'order_data', 'transaction_date', transaction_date, false FROM order_data
    UNION ALL SELECT 'user_data', 'creation_date', creation_date, false FROM user_data
    UNION ALL SELECT 'user_data', 'birthdate', birthdate, false FROM user_data
    UNION ALL SELECT 'transactional_campaign_data', 'transaction_date', transaction_date, false
    FROM transactional_campaign_data
    UNION ALL SELECT 'transactional_campaign_data', 'estimated_arrival', estimated_arrival, false
    FROM transactional_campaign_data
), judged AS (
    SELECT table_name, column_name, raw_value, CASE
        WHEN NOT is_count THEN if(raw_value IN (SELECT raw FROM moments), NULL, 'nulled')
        WHEN try_cast(regexp_replace(raw_value, '[^0-9]', '', 'g') AS BIGINT) IS NULL THEN 'nulled'
        WHEN '-' IN raw_value OR len(regexp_extract_all(raw_value, '[0-9]+')) > 1 THEN 'distorted'
    END AS effect
    FROM cells WHERE raw_value IS NOT NULL
)
SELECT *, count(*) AS row_count FROM judged WHERE effect IS NOT NULL GROUP BY ALL
