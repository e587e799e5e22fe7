SELECT *, count(*) AS n_records
FROM (
    SELECT 'stock_feed' AS table_name, symbol AS key_value, NULL::DATE AS price_date FROM stock_feed
    UNION ALL SELECT 'account_feed', account_id, NULL FROM account_feed
    UNION ALL SELECT 'order_feed', order_id, NULL FROM order_feed
    UNION ALL SELECT 'trade_feed', trade_id, NULL FROM trade_feed
    UNION ALL SELECT 'archived_bars', symbol, price_date FROM archived_bars
    UNION ALL SELECT 'raw_daily_prices', symbol, price_date FROM raw_daily_prices
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
