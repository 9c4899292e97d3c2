WITH judged AS (
    SELECT offer.*, delivered_on >= DATE '2023-07-01' AS is_second, CASE
        WHEN (source_file, source_row) NOT IN (SELECT (source_file, source_row) FROM stored_offers)
            THEN 'quarantined'
        WHEN delivered_on >= DATE '2023-07-01' THEN 'loaded'
        WHEN (order_id IS NULL OR order_id IN (
                SELECT order_id FROM order_with_merchant_data
                WHERE delivered_on < DATE '2023-07-01'))
            AND (campaign_id IS NULL OR campaign_id IN (
                SELECT campaign_id FROM campaign_rows
                WHERE delivered_on < DATE '2023-07-01' AND NOT bad_discount))
            THEN 'loaded'
        ELSE 'recovered' END AS outcome
    FROM transactional_campaign_data AS offer
)
SELECT source_file, source_row, order_id, campaign_id, outcome,
    CASE WHEN outcome != 'quarantined' THEN row_number() OVER (
        ORDER BY outcome = 'quarantined', outcome, is_second, source_file, source_row
    ) END AS transaction_id
FROM judged
