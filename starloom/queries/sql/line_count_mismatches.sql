SELECT order_id, count(*) FILTER (is_price) AS price_lines,
    count(*) FILTER (NOT is_price) AS product_lines,
    coalesce(sum(price_lines - product_lines) OVER earlier, 0)::BIGINT AS shift_before
FROM (
    SELECT order_id, true AS is_price FROM line_item_data_prices
    UNION ALL SELECT order_id, false FROM line_item_data_products
)
WHERE order_id IS NOT NULL
GROUP BY order_id
WINDOW earlier AS (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY price_lines <> product_lines OR shift_before <> 0
