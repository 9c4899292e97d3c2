SELECT row_number() OVER (ORDER BY source_file, source_row) AS transaction_id,
    order_id, campaign_id, transaction_date, estimated_arrival, availed
FROM stored_offers
