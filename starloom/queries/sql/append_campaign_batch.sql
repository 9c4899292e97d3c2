SELECT row_number() OVER (ORDER BY batch_number, source_file, source_row) AS transaction_id,
    batch_number, order_id, campaign_id, availed IS DISTINCT FROM 0 AS availed,
    source_file, source_row
FROM (
    SELECT *, if(delivered_on < DATE '2023-07-01', 1, 2) AS batch_number
    FROM transactional_campaign_data
)
