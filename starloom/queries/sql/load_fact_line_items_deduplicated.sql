SELECT row_number() OVER (ORDER BY source_file, source_row, price_nth) AS line_item_id,
    order_id, product_id, cents AS price, pieces::INTEGER AS quantity
FROM (
    SELECT DISTINCT ON (order_id, product_id, cents, pieces) * FROM line_pairs WHERE accepted
    ORDER BY source_file, source_row, price_nth
)
