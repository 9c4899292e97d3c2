SELECT order_id, line_count, coalesce(units, 0)::BIGINT AS units, coalesce(revenue, 0) AS revenue
FROM order_values
