WITH declared (entity, check_name, checked) AS (VALUES
    ('stocks', 'unique', 'symbol'),
    ('stocks', 'not_null', 'symbol company_name sector exchange'),
    ('stocks', 'accepted_values', 'sector exchange'),
    ('accounts', 'unique', 'account_id'),
    ('accounts', 'not_null', 'account_id user_name account_type balance'),
    ('accounts', 'positive_value', 'balance'),
    ('accounts', 'accepted_values', 'account_type'),
    ('orders', 'unique', 'order_id'),
    ('orders', 'not_null', 'order_id account_id symbol order_type quantity price status'),
    ('orders', 'positive_value', 'quantity price order_amount'),
    ('orders', 'accepted_values', 'order_type status'),
    ('orders', 'relationships', 'account_id symbol'),
    ('trades', 'unique', 'trade_id'),
    ('trades', 'not_null', 'trade_id order_id account_id symbol trade_type'),
    ('trades', 'not_null', 'quantity price total_amount'),
    ('trades', 'positive_value', 'quantity price total_amount'),
    ('trades', 'accepted_values', 'trade_type'),
    ('trades', 'relationships', 'order_id account_id symbol'),
    ('daily_prices', 'unique', 'price_id'),
    ('daily_prices', 'not_null', 'price_id symbol price_date'),
    ('daily_prices', 'not_null', 'open_price high_price low_price close_price volume'),
    ('daily_prices', 'positive_value', 'open_price high_price low_price close_price volume'),
    ('daily_prices', 'relationships', 'symbol')
),
checks AS (
    SELECT 'raw_' || entity AS table_name, 'stg_' || entity AS model, check_name,
           unnest(string_split(checked, ' ')) AS column_name
    FROM declared
),
table_keys (table_name, column_name, key_value) AS (
    SELECT 'raw_stocks', 'symbol', symbol FROM raw_stocks
    UNION ALL SELECT 'raw_accounts', 'account_id', account_id FROM raw_accounts
    UNION ALL SELECT 'raw_orders', 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'raw_trades', 'trade_id', trade_id FROM raw_trades
    UNION ALL SELECT 'raw_daily_prices', 'price_id', id::VARCHAR FROM raw_daily_prices
),
offences AS (
    SELECT table_name, column_name, 'unique' AS check_name FROM table_keys
    GROUP BY table_name, column_name, key_value HAVING count(key_value) > 1
    UNION ALL SELECT table_name, column_name, 'not_null' FROM $check_not_null
    UNION ALL SELECT table_name, column_name, 'positive_value' FROM $check_positive_values
    UNION ALL SELECT table_name, column_name, 'accepted_values' FROM $check_accepted_values
    UNION ALL SELECT table_name, column_name, 'relationships' FROM $check_relationships
)
SELECT model, column_name, check_name,
       count(offences.table_name) AS failures, count(offences.table_name) = 0 AS passed
FROM checks
LEFT JOIN offences USING (table_name, column_name, check_name)
GROUP BY ALL
