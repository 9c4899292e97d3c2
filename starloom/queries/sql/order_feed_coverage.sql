WITH mentions (order_id, feed) AS (
    SELECT order_id, 'orders' FROM order_data
    UNION SELECT order_id, 'merchants' FROM order_with_merchant_data
    UNION SELECT order_id, 'prices' FROM line_item_data_prices
    UNION SELECT order_id, 'products' FROM line_item_data_products
    UNION SELECT order_id, 'delays' FROM order_delays
    UNION SELECT order_id, 'campaigns' FROM transactional_campaign_data
)
SELECT 'orders' IN feeds AS in_orders, 'merchants' IN feeds AS in_merchants,
    'prices' IN feeds AS in_prices, 'products' IN feeds AS in_products,
    'delays' IN feeds AS in_delays, 'campaigns' IN feeds AS in_campaigns,
    count(*) AS order_count, min(order_id) AS first_order_id
FROM (SELECT order_id, list(feed) AS feeds FROM mentions WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
