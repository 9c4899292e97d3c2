SELECT order_id, merchant_id, staff_id, delay_minutes AS delay_in_days
FROM last_assignments LEFT JOIN last_delays USING (order_id)
