WITH parents AS (
    SELECT 'symbol' AS column_name, symbol AS missing_value FROM raw_stocks
    UNION ALL SELECT 'account_id', account_id FROM raw_accounts
    UNION ALL SELECT 'order_id', order_id FROM raw_orders
),
children (table_name, column_name, row_key, missing_value) AS (
    SELECT 'raw_orders', 'account_id', order_id, account_id FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'symbol', order_id, symbol FROM raw_orders
    UNION ALL SELECT 'raw_trades', 'order_id', trade_id, order_id FROM raw_trades
    UNION ALL SELECT 'raw_trades', 'account_id', trade_id, account_id FROM raw_trades
    UNION ALL SELECT 'raw_trades', 'symbol', trade_id, symbol FROM raw_trades
    UNION ALL SELECT 'raw_daily_prices', 'symbol', id::VARCHAR, symbol FROM raw_daily_prices
)
SELECT * FROM children ANTI JOIN parents USING (column_name, missing_value)
WHERE missing_value IS NOT NULL
