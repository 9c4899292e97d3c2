SELECT 'fact_orders' AS table_name, count(*) AS rows_at_stop, count(*) AS stored_rows,
    NULL::BIGINT AS last_id
FROM last_assignments
UNION ALL
SELECT 'fact_campaign_transactions', count(*), count(*), nullif(count(*), 0) FROM stored_offers
UNION ALL
SELECT 'fact_line_items', 0, count(*), nullif(count(*), 0) FROM line_pairs WHERE accepted
