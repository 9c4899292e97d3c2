WITH span AS (
    SELECT min(day) AS first_day, date_diff('month', min(day), max(day)) + 1 AS months
    FROM last_orders
), demand AS (
    SELECT product_id, date_diff('month', (SELECT first_day FROM span), day) AS month,
        count(*) AS orders
    FROM baskets JOIN last_orders USING (order_id) WHERE day IS NOT NULL GROUP BY ALL
), fits AS (
    SELECT product_id, count(*) AS months, avg(coalesce(orders, 0)) AS level,
        if(count(*) = 1, 0, regr_slope(coalesce(orders, 0), month)) AS trend,
        level + trend * (count(*) - avg(month)) AS next_value
    FROM (
        SELECT product_id, unnest(range((SELECT months FROM span))) AS month
        FROM (SELECT DISTINCT product_id FROM demand)
    )
    LEFT JOIN demand USING (product_id, month)
    GROUP BY product_id
)
SELECT product_id,
    (date_trunc('month', (SELECT first_day FROM span)) + to_months(months))::DATE AS forecast_month,
    if(abs(trend) > 1e-9, trend, 0) AS slope, if(next_value > 1e-9, next_value, 0) AS forecast
FROM fits
