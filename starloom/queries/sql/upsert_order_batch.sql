WITH batches AS (
    SELECT DISTINCT ON (order_id, is_second) *, delivered_on >= DATE '2023-07-01' AS is_second
    FROM order_with_merchant_data WHERE order_id IS NOT NULL
    ORDER BY source_file DESC, source_row DESC
)
SELECT order_id,
    last(merchant_id ORDER BY is_second) AS merchant_id,
    last(staff_id ORDER BY is_second) AS staff_id,
    CASE WHEN NOT bool_or(is_second) THEN 'kept'
         WHEN bool_and(is_second) THEN 'inserted'
         WHEN count(DISTINCT [merchant_id, staff_id]) = 1 THEN 'unchanged'
         ELSE 'changed' END AS outcome
FROM batches GROUP BY order_id
