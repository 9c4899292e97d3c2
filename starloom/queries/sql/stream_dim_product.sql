SELECT product_id, product_name, product_type, cents AS price, source_file, source_row
FROM stored_products
