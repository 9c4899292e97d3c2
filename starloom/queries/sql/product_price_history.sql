WITH daily AS (
    SELECT DISTINCT ON (product_id, delivered_on) product_id, delivered_on, cents
    FROM product_rows WHERE product_id IS NOT NULL AND cents IS NOT NULL
    ORDER BY source_file DESC, source_row DESC
), changes AS (
    SELECT * FROM daily
    QUALIFY cents IS DISTINCT FROM lag(cents) OVER (PARTITION BY product_id ORDER BY delivered_on)
)
SELECT product_id, delivered_on AS valid_from,
    lead(delivered_on) OVER (PARTITION BY product_id ORDER BY delivered_on) AS valid_to,
    cents AS price
FROM changes
