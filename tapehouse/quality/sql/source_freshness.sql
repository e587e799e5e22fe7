SELECT *,
       (epoch_us(TIMESTAMP '2024-06-29 21:00:00') - epoch_us(newest_at)) / 1e6 AS age_seconds,
       CASE WHEN newest_at >= TIMESTAMP '2024-06-28 21:00:00' THEN 'pass'
            WHEN newest_at >= TIMESTAMP '2024-06-27 21:00:00' THEN 'warn'
            ELSE 'error' END AS status
FROM (
    SELECT 'raw_stocks' AS table_name, max(created_at) AS newest_at FROM raw_stocks
    UNION ALL SELECT 'raw_accounts', max(created_at) FROM raw_accounts
    UNION ALL SELECT 'raw_orders', max(created_at) FROM raw_orders
    UNION ALL SELECT 'raw_trades', max(traded_at) FROM raw_trades
    UNION ALL SELECT 'raw_daily_prices', max(created_at) FROM raw_daily_prices
)
