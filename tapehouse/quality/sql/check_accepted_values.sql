SELECT *, count(*) AS n_records
FROM (
    SELECT 'raw_stocks' AS table_name, 'sector' AS column_name, sector AS bad_value FROM raw_stocks
    WHERE sector NOT IN ('Technology', 'Finance', 'Healthcare', 'Energy',
                         'Consumer Discretionary', 'Consumer Staples')
    UNION ALL SELECT 'raw_stocks', 'exchange', exchange FROM raw_stocks
    WHERE exchange NOT IN ('NASDAQ', 'NYSE')
    UNION ALL SELECT 'raw_accounts', 'account_type', account_type FROM raw_accounts
    WHERE account_type NOT IN ('individual', 'institutional')
    UNION ALL SELECT 'raw_orders', 'order_type', order_type FROM raw_orders
    WHERE order_type NOT IN ('buy', 'sell')
    UNION ALL SELECT 'raw_orders', 'status', status FROM raw_orders
    WHERE status NOT IN ('filled', 'cancelled', 'partial')
    UNION ALL SELECT 'raw_trades', 'trade_type', trade_type FROM raw_trades
    WHERE trade_type NOT IN ('buy', 'sell')
)
GROUP BY ALL
