SELECT order_id, user_id, day AS order_date, country, merchant_id, delay_minutes AS delay_in_days,
    coalesce(line_count, 0) AS line_count, coalesce(revenue, 0) AS revenue,
    EXISTS (
        SELECT 1 FROM transactional_campaign_data AS offer
        WHERE offer.order_id = last_orders.order_id AND availed IS DISTINCT FROM 0
    ) AS campaign_availed
FROM last_orders
LEFT JOIN last_users USING (user_id)
LEFT JOIN last_assignments USING (order_id)
LEFT JOIN last_delays USING (order_id)
LEFT JOIN order_values USING (order_id)
