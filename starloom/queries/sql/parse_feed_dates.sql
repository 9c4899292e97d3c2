WITH cells (table_name, source_file, source_row, column_name, raw) AS (
    SELECT 'user_data', source_file, source_row,
        unnest(['creation_date', 'birthdate']), unnest([creation_date, birthdate])
    FROM user_data
    UNION ALL
    SELECT 'order_data', source_file, source_row, 'transaction_date', transaction_date
    FROM order_data
    UNION ALL
    SELECT 'transactional_campaign_data', source_file, source_row,
        unnest(['transaction_date', 'estimated_arrival']),
        unnest([transaction_date, estimated_arrival])
    FROM transactional_campaign_data
),
parts AS (
    SELECT *, regexp_extract(trim(raw, ' '),
        '^(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4})'
        '(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?))?$', ['day', 'time']) AS part
    FROM cells WHERE raw IS NOT NULL
),
readings AS (
    SELECT *, list_filter([
        {'notation': 'year_first', 'day': try_strptime(part.day, '%Y-%m-%d')},
        {'notation': 'month_first', 'day': try_strptime(part.day, '%m/%d/%Y')},
        {'notation': 'day_first', 'day': try_strptime(part.day, '%d/%m/%Y')}
    ], lambda reading: year(reading.day) >= 1)[1] AS best
    FROM parts
)
SELECT table_name, source_file, source_row, column_name, best.notation AS notation,
    best.day::DATE + coalesce(nullif(part.time[:15], ''), '00:00')::TIME AS parsed_at
FROM readings
