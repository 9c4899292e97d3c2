SELECT user_id, count(order_id) AS order_count, min(day) AS first_order_date,
    max(day) AS last_order_date, coalesce(sum(revenue), 0) AS revenue,
    rank() OVER (ORDER BY coalesce(sum(order_values.revenue), 0) DESC) AS revenue_rank
FROM last_users LEFT JOIN last_orders USING (user_id) LEFT JOIN order_values USING (order_id)
GROUP BY user_id
