SELECT 'fact_orders' AS table_name, count(*) AS input_rows,
    count(*) - count(order_id) AS rejected_rows, count(DISTINCT order_id) AS stored_rows
FROM order_with_merchant_data
UNION ALL
SELECT 'fact_campaign_transactions', count(*), count(*) - (SELECT count(*) FROM stored_offers),
    (SELECT count(*) FROM stored_offers)
FROM transactional_campaign_data
UNION ALL
SELECT 'fact_line_items', count(*), count(*) FILTER (NOT accepted), count(*) FILTER (accepted)
FROM line_pairs
