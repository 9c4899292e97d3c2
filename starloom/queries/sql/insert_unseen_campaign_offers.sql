SELECT DISTINCT ON (order_id, campaign_id) order_id, campaign_id,
    availed IS DISTINCT FROM 0 AS availed,
    if(delivered_on < DATE '2023-07-01', 1, 2) AS batch_number, source_file, source_row
FROM transactional_campaign_data
ORDER BY batch_number, source_file, source_row
