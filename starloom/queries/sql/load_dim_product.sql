SELECT product_id, product_name, product_type, cents AS price FROM stored_products
