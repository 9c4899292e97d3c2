WITH offers AS (
    SELECT DISTINCT ON (campaign_id, order_id) campaign_id, order_id,
        availed IS DISTINCT FROM 0 AS taken
    FROM transactional_campaign_data WHERE order_id IS NOT NULL
    ORDER BY source_file DESC, source_row DESC
)
SELECT campaign_id, points AS discount, count(order_id) AS orders_offered,
    count(*) FILTER (taken) AS orders_availed,
    coalesce(sum(revenue) FILTER (taken), 0) AS availed_revenue,
    round(availed_revenue * points * 0.01, 2) AS discount_cost
FROM stored_campaigns LEFT JOIN offers USING (campaign_id) LEFT JOIN order_values USING (order_id)
GROUP BY campaign_id, points
