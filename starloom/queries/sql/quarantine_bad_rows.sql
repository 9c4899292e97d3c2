WITH judged (table_name, source_file, source_row, reasons) AS (
    SELECT 'product_list', source_file, source_row,
        concat_ws(',', if(product_id IS NULL, 'null_key', NULL), if(bad_price, 'price_range', NULL))
    FROM product_rows
    UNION ALL
    SELECT 'user_data', source_file, source_row, 'null_key' FROM user_data WHERE user_id IS NULL
    UNION ALL
    SELECT 'campaign_data', source_file, source_row,
        concat_ws(',', if(bad_discount, 'discount_range', NULL),
                  if(campaign_id IS NULL, 'null_key', NULL))
    FROM campaign_rows
    UNION ALL
    SELECT 'order_with_merchant_data', source_file, source_row, 'null_key'
    FROM order_with_merchant_data WHERE order_id IS NULL
    UNION ALL
    SELECT 'line_item_data_prices', source_file, source_row,
        concat_ws(',', if(bad_price, 'price_range', NULL), if(bad_quantity, 'quantity_range', NULL))
    FROM price_lines
)
SELECT * FROM judged WHERE reasons <> ''
