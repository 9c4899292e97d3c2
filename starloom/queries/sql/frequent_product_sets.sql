WITH RECURSIVE occurrences (order_id, items, order_count) AS (
    SELECT DISTINCT order_id, []::VARCHAR[], 0::BIGINT FROM baskets
    UNION ALL
    SELECT order_id, list_append(items, product_id),
        count(*) OVER (PARTITION BY items, product_id) AS holding
    FROM occurrences JOIN baskets USING (order_id)
    WHERE coalesce(product_id > items[-1], true)
    QUALIFY holding >= 5 AND holding * 1000 >= (SELECT count(DISTINCT order_id) FROM baskets)
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INTEGER AS set_size, order_count
FROM (SELECT DISTINCT items, order_count FROM occurrences WHERE len(items) >= 2)
