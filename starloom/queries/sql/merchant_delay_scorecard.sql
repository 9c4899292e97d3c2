SELECT merchant_id, count(*) AS order_count, count(days) AS delayed_orders,
    count(days) / count(*) AS delayed_share, avg(days) AS mean_delay,
    list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_delay
FROM (
    SELECT merchant_id, if(delay_minutes > 0, delay_minutes, NULL) AS days
    FROM last_assignments LEFT JOIN last_delays USING (order_id)
)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
