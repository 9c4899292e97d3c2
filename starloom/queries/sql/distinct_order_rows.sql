SELECT order_id, user_id, estimated_arrival, transaction_date, count(*) AS copies,
    min(source_file) AS source_file,
    first(source_row ORDER BY source_file, source_row) AS source_row
FROM order_data GROUP BY ALL
