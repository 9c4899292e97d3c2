SELECT order_id, user_id, merchant_id, staff_id, moment AS transaction_date,
    CASE WHEN promised_days <= DATE '9999-12-31' - day
         THEN moment + to_days(promised_days::INTEGER) END AS estimated_arrival,
    delay_minutes AS delay_in_days
FROM last_assignments LEFT JOIN last_delays USING (order_id) LEFT JOIN last_orders USING (order_id)
