SELECT CASE grouping(order_month, product_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'month' ELSE 'total' END AS grain,
    order_month, product_type, count(*) AS line_count, sum(pieces)::BIGINT AS units,
    sum(amount) AS revenue
FROM (
    SELECT date_trunc('month', day)::DATE AS order_month, product_type, pieces, amount
    FROM order_lines
    LEFT JOIN last_orders USING (order_id)
    LEFT JOIN last_products USING (product_id)
    WHERE amount IS NOT NULL
)
GROUP BY ROLLUP (order_month, product_type)
HAVING count(*) > 0
