SELECT DISTINCT ON (order_id) order_id, merchant_id, staff_id, source_file
FROM order_with_merchant_data
WHERE source_file NOT IN (SELECT source_file FROM order_with_merchant_data WHERE order_id IS NULL)
ORDER BY source_file DESC, source_row DESC
