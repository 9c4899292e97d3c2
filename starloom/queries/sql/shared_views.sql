-- Readings of the archived tables that every definition in this folder may use.
WITH
-- Each valid date text with its moment; formatting it back rules out lenient parses.
moments AS (
    SELECT raw, moment, moment::DATE AS day
    FROM (
        SELECT raw, notation, CASE notation
            WHEN 1 THEN try_strptime(trim(raw, ' '), '%Y-%m-%d')
            WHEN 2 THEN try_strptime(trim(raw, ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S'])
            WHEN 3 THEN try_strptime(trim(raw, ' '), '%m/%d/%Y')
            WHEN 4 THEN try_strptime(trim(raw, ' '), ['%m/%d/%Y %H:%M:%S', '%m/%d/%YT%H:%M:%S'])
        END AS moment
        FROM (
            SELECT raw, unnest([1, 2, 3, 4]) AS notation
            FROM (
                SELECT transaction_date AS raw FROM order_data
                UNION SELECT unnest([creation_date, birthdate]) FROM user_data
                UNION SELECT unnest([transaction_date, estimated_arrival])
                FROM transactional_campaign_data
            )
        )
    )
    WHERE year(moment) BETWEEN 1 AND 9999 AND replace(trim(raw, ' '), 'T', ' ') = CASE notation
        WHEN 1 THEN strftime(moment, '%Y-%m-%d')
        WHEN 2 THEN strftime(moment, '%Y-%m-%d %H:%M:%S')
        WHEN 3 THEN strftime(moment, '%m/%d/%Y')
        WHEN 4 THEN strftime(moment, '%m/%d/%Y %H:%M:%S')
    END
),
-- Prices go through their shortest text, so that 1.005 rounds up.
product_rows AS (
    SELECT *,
        CASE WHEN abs(price) < 0.001 THEN 0.00
             WHEN abs(price) < 99999999.995 THEN price::VARCHAR::DECIMAL(10, 2) END AS cents,
        coalesce(NOT isnan(price) AND cents IS NULL, false) AS bad_price
    FROM product_list
),
price_lines AS (
    SELECT *,
        row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS nth,
        CASE WHEN abs(price) < 0.001 THEN 0.00
             WHEN abs(price) < 99999999.995 THEN price::VARCHAR::DECIMAL(10, 2) END AS cents,
        try_cast(regexp_replace(quantity, '[^0-9]', '', 'g') AS BIGINT) AS pieces,
        coalesce(NOT isnan(price) AND cents IS NULL, false) AS bad_price,
        coalesce(pieces > 2147483647, false) AS bad_quantity,
        CASE WHEN NOT bad_quantity THEN cents::DECIMAL(38, 2) * pieces END AS amount
    FROM line_item_data_prices
),
product_lines AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_row) AS nth
    FROM line_item_data_products
),
order_lines AS (
    SELECT price_lines.*, product_id, product_name
    FROM price_lines JOIN product_lines USING (order_id, nth)
),
order_values AS (
    SELECT order_id, count(*) AS line_count, sum(amount) AS revenue,
        sum(pieces) FILTER (amount IS NOT NULL) AS units
    FROM price_lines WHERE order_id IS NOT NULL GROUP BY order_id
),
campaign_rows AS (
    SELECT *,
        regexp_replace(discount, '[^0-9.]', '', 'g') AS number_text,
        coalesce(try_cast(number_text AS DOUBLE) >= 999.995, false) AS bad_discount,
        CASE WHEN try_cast(number_text AS DOUBLE) < 999.995
             THEN number_text::DECIMAL(5, 2) END AS points
    FROM campaign_data
),
-- Each id's last row, whether or not the warehouse would accept it.
last_orders AS (
    SELECT order_id, user_id, moment, day,
        try_cast(regexp_replace(estimated_arrival, '[^0-9]', '', 'g') AS BIGINT) AS promised_days
    FROM order_data LEFT JOIN moments ON raw = transaction_date
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, source_row DESC) = 1
),
last_assignments AS (
    SELECT DISTINCT ON (order_id) * FROM order_with_merchant_data WHERE order_id IS NOT NULL
    ORDER BY source_file DESC, source_row DESC
),
last_delays AS (
    SELECT DISTINCT ON (order_id) * FROM order_delays WHERE order_id IS NOT NULL
    ORDER BY source_file DESC, source_row DESC
),
last_users AS (
    SELECT DISTINCT ON (user_id) * FROM user_data WHERE user_id IS NOT NULL
    ORDER BY source_file DESC, source_row DESC
),
last_cards AS (
    SELECT DISTINCT ON (user_id) * FROM user_credit_card ORDER BY source_file DESC, source_row DESC
),
last_jobs AS (
    SELECT DISTINCT ON (user_id) * FROM user_job ORDER BY source_file DESC, source_row DESC
),
last_products AS (
    SELECT DISTINCT ON (product_id) * FROM product_list WHERE product_id IS NOT NULL
    ORDER BY source_file DESC, source_row DESC
),
-- What the warehouse accepts.
stored_products AS (
    SELECT DISTINCT ON (product_id) * FROM product_rows
    WHERE product_id IS NOT NULL AND NOT bad_price
    ORDER BY source_file DESC, source_row DESC
),
stored_campaigns AS (
    SELECT DISTINCT ON (campaign_id) * FROM campaign_rows
    WHERE campaign_id IS NOT NULL AND NOT bad_discount
    ORDER BY source_file DESC, source_row DESC
),
stored_offers AS (
    SELECT source_file, source_row, order_id, campaign_id, made.moment AS transaction_date,
        due.moment AS estimated_arrival, availed IS DISTINCT FROM 0 AS availed
    FROM transactional_campaign_data AS offer
    LEFT JOIN moments AS made ON made.raw = offer.transaction_date
    LEFT JOIN moments AS due ON due.raw = offer.estimated_arrival
    WHERE (order_id IS NULL OR order_id IN (SELECT order_id FROM last_assignments))
      AND (campaign_id IS NULL OR campaign_id IN (SELECT campaign_id FROM stored_campaigns))
),
line_pairs AS (
    SELECT product.order_id, product_id, cents, pieces, product.source_file, product.source_row,
        product.nth AS product_nth, priced.nth AS price_nth,
        NOT bad_price AND NOT bad_quantity
        AND (product.order_id IS NULL
             OR product.order_id IN (SELECT order_id FROM last_assignments))
        AND (product_id IS NULL
             OR product_id IN (SELECT product_id FROM stored_products)) AS accepted
    FROM product_lines AS product
    JOIN price_lines AS priced ON product.order_id IS NOT DISTINCT FROM priced.order_id
),
-- The rows of the four keyed feeds, with all their other feed columns as one `version`.
keyed_rows (table_name, key_name, key_value, source_file, source_row, delivered_on, version) AS (
    SELECT 'product_list', 'product_id', product_id, source_file, source_row, delivered_on,
        [product_name, product_type, if(isnan(price), 'nan', (price + 0.0)::VARCHAR)]
    FROM product_list
    UNION ALL
    SELECT 'user_data', 'user_id', user_id, source_file, source_row, delivered_on,
        [name, creation_date, street, state, city, country, birthdate, gender, device_address,
         user_type]
    FROM user_data
    UNION ALL
    SELECT 'campaign_data', 'campaign_id', campaign_id, source_file, source_row, delivered_on,
        [campaign_name, campaign_description, discount]
    FROM campaign_data
    UNION ALL
    SELECT 'order_with_merchant_data', 'order_id', order_id, source_file, source_row, delivered_on,
        [merchant_id, staff_id]
    FROM order_with_merchant_data
),
known_ids AS (SELECT DISTINCT key_name AS child_column, key_value FROM keyed_rows),
named_ids (child_table, child_column, key_value) AS (
    SELECT 'line_item_data_products', 'order_id', order_id FROM line_item_data_products
    UNION ALL
    SELECT 'line_item_data_products', 'product_id', product_id FROM line_item_data_products
    UNION ALL
    SELECT 'line_item_data_prices', 'order_id', order_id FROM line_item_data_prices
    UNION ALL
    SELECT 'transactional_campaign_data', 'order_id', order_id FROM transactional_campaign_data
    UNION ALL
    SELECT 'transactional_campaign_data', 'campaign_id', campaign_id
    FROM transactional_campaign_data
    UNION ALL
    SELECT 'order_delays', 'order_id', order_id FROM order_delays
    UNION ALL
    SELECT 'order_data', 'user_id', user_id FROM order_data
),
dangling_ids AS (
    SELECT child_table, child_column, key_value, count(*) AS row_count
    FROM named_ids ANTI JOIN known_ids USING (child_column, key_value)
    WHERE key_value IS NOT NULL
    GROUP BY ALL
),
baskets AS (
    SELECT DISTINCT order_id, product_id FROM line_item_data_products
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
