SELECT order_id, product_id, product_name, price, coalesce(sum(pieces), 0)::BIGINT AS quantity
FROM order_lines
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND NOT isnan(price)
GROUP BY ALL
