SELECT product_id, count(*) FILTER (cents < listed) AS lines_below,
    count(*) FILTER (cents = listed) AS lines_equal,
    count(*) FILTER (cents > listed) AS lines_above,
    count(*) FILTER (listed IS NULL) AS lines_unlisted
FROM (
    SELECT product_id, cents, (
        SELECT entry.cents FROM product_rows AS entry
        WHERE entry.product_id = line.product_id AND entry.delivered_on <= line.delivered_on
          AND entry.cents IS NOT NULL
        ORDER BY entry.delivered_on DESC, entry.source_file DESC, entry.source_row DESC
        LIMIT 1
    ) AS listed
    FROM order_lines AS line
    WHERE product_id IS NOT NULL AND cents IS NOT NULL
)
GROUP BY product_id
