SELECT day AS order_date, count(*) AS order_count, count(DISTINCT user_id) AS buyer_count
FROM last_orders WHERE day IS NOT NULL GROUP BY day
