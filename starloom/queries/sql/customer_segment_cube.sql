SELECT grouping(country, user_type, job_level)::INTEGER AS rolled_up, country, user_type, job_level,
    count(DISTINCT user_id) AS customer_count,
    count(DISTINCT user_id) FILTER (order_id IS NOT NULL) AS buyer_count,
    count(order_id) AS order_count
FROM last_users LEFT JOIN last_jobs USING (user_id) LEFT JOIN last_orders USING (user_id)
GROUP BY CUBE (country, user_type, job_level)
HAVING count(*) > 0
