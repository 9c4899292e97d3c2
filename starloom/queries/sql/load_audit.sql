SELECT 'dim_product' AS table_name, count(*) AS feed_rows, count(*) AS joined_rows FROM product_list
UNION ALL
SELECT 'dim_campaign', count(*), count(*) FROM campaign_data
UNION ALL
SELECT 'fact_campaign_transactions', count(*), count(*) FROM transactional_campaign_data
UNION ALL
SELECT 'dim_customer', (SELECT count(*) FROM user_data), count(*)
FROM user_data AS account
LEFT JOIN user_credit_card AS card ON card.user_id IS NOT DISTINCT FROM account.user_id
LEFT JOIN user_job AS job ON job.user_id IS NOT DISTINCT FROM account.user_id
UNION ALL
SELECT 'fact_orders', (SELECT count(*) FROM order_with_merchant_data), count(*)
FROM order_with_merchant_data AS assigned
LEFT JOIN order_delays AS delay ON delay.order_id IS NOT DISTINCT FROM assigned.order_id
UNION ALL
SELECT 'fact_line_items', (SELECT count(*) FROM line_item_data_products), count(*) FROM line_pairs
