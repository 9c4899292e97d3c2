WITH prices AS (
    SELECT *, row_number() OVER (ORDER BY order_id NULLS LAST, source_file, source_row) AS place
    FROM price_lines
), products AS (
    SELECT *, row_number() OVER (ORDER BY order_id NULLS LAST, source_file, source_row) AS place
    FROM line_item_data_products
)
SELECT prices.order_id, product_id, product_name, price,
    coalesce(sum(pieces), 0)::BIGINT AS quantity
FROM prices JOIN products USING (place)
WHERE prices.order_id IS NOT NULL AND product_id IS NOT NULL AND product_name IS NOT NULL
  AND NOT isnan(price)
GROUP BY ALL
