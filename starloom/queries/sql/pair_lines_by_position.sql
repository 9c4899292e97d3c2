WITH prices AS (
    SELECT *, row_number() OVER (ORDER BY order_id NULLS LAST, source_file, source_row) AS place
    FROM line_item_data_prices
), products AS (
    SELECT *, row_number() OVER (ORDER BY order_id NULLS LAST, source_file, source_row) AS place
    FROM line_item_data_products
)
SELECT prices.place - 1 AS ordinal, prices.order_id AS order_id_caller,
    CASE WHEN NOT isnan(price) THEN price END AS price, quantity,
    products.order_id AS order_id_other, product_id, product_name,
    products.place IS NOT NULL
        AND prices.order_id IS NOT DISTINCT FROM products.order_id AS same_order
FROM prices LEFT JOIN products ON prices.place = products.place
