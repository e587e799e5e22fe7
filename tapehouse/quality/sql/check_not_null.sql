SELECT table_name, field.key AS column_name, row_key
FROM (
    SELECT 'raw_stocks' AS table_name, symbol AS row_key, to_json(t) AS fields FROM raw_stocks t
    UNION ALL SELECT 'raw_accounts', account_id, to_json(t) FROM raw_accounts t
    UNION ALL SELECT 'raw_orders', order_id, to_json(t) FROM raw_orders t
    UNION ALL SELECT 'raw_trades', trade_id, to_json(t) FROM raw_trades t
    UNION ALL SELECT 'raw_daily_prices', id::VARCHAR, to_json(t) FROM raw_daily_prices t
), json_each(fields) field
WHERE field.type = 'NULL' AND field.key NOT IN ('email', 'created_at', 'traded_at')
