SELECT order_id, NULL::VARCHAR AS user_id, merchant_id, staff_id,
    NULL::TIMESTAMP AS transaction_date, NULL::TIMESTAMP AS estimated_arrival,
    delay_minutes AS delay_in_days
FROM last_assignments LEFT JOIN last_delays USING (order_id)
