SELECT product_lines, count(*) FILTER (product.nth = 1 AND priced.nth = 1) AS order_count,
    count(*) FILTER (product.nth = 1) AS price_lines, count(*) AS joined_rows,
    coalesce(sum(amount) FILTER (product.nth = 1), 0) AS revenue,
    coalesce(sum(amount), 0) AS joined_revenue
FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS product_lines FROM product_lines
) AS product
JOIN price_lines AS priced ON product.order_id IS NOT DISTINCT FROM priced.order_id
GROUP BY product_lines
