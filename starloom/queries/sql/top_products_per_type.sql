SELECT product_type,
    row_number() OVER best_first::INTEGER AS product_rank,
    product_id, last_products.product_name, sum(pieces)::BIGINT AS units, sum(amount) AS revenue
FROM order_lines JOIN last_products USING (product_id)
WHERE amount IS NOT NULL AND product_type IS NOT NULL
GROUP BY product_type, product_id, last_products.product_name
WINDOW best_first AS (PARTITION BY product_type ORDER BY sum(amount) DESC, product_id)
QUALIFY product_rank <= 10
