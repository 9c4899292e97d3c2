SELECT DISTINCT nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
    nullif(product_type, '') AS product_type, CASE WHEN NOT isnan(price) THEN price END AS price
FROM product_list
