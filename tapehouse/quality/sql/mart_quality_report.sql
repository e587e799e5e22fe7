WITH accounts AS $mart_account_summary,
days AS $mart_daily_trading,
stocks AS $mart_stock_performance,
sectors AS $mart_sector_performance,
counts (model, failing) AS (
    SELECT 'mart_account_summary', MAP {
        'account_id unique': (SELECT count(*) FROM (
            SELECT 1 FROM accounts GROUP BY account_id HAVING count(account_id) > 1)),
        'account_id not_null': count(*) - count(account_id),
        'account_type not_null': count(*) - count(account_type),
        'balance not_null': count(*) - count(balance),
        'total_trades not_null': count(*) - count(total_trades),
        'balance positive_value': count(*) FILTER (balance <= 0),
        'account_type accepted_values': count(DISTINCT account_type)
            FILTER (account_type NOT IN ('individual', 'institutional'))
    } FROM accounts
    UNION ALL
    SELECT 'mart_daily_trading', MAP {
        'trade_date not_null': count(*) - count(trade_date),
        'symbol not_null': count(*) - count(symbol),
        'total_trades not_null': count(*) - count(total_trades),
        'total_amount not_null': count(*) - count(total_amount)
    } FROM days
    UNION ALL
    SELECT 'mart_stock_performance', MAP {
        'symbol unique': (SELECT count(*) FROM (
            SELECT 1 FROM stocks GROUP BY symbol HAVING count(symbol) > 1)),
        'symbol not_null': count(*) - count(symbol),
        'company_name not_null': count(*) - count(company_name),
        'sector not_null': count(*) - count(sector)
    } FROM stocks
    UNION ALL
    SELECT 'mart_sector_performance', MAP {
        'sector unique': (SELECT count(*) FROM (
            SELECT 1 FROM sectors GROUP BY sector HAVING count(sector) > 1)),
        'sector not_null': count(*) - count(sector),
        'stock_count not_null': count(*) - count(stock_count),
        'total_volume not_null': count(*) - count(total_volume),
        'stock_count positive_value': count(*) FILTER (stock_count <= 0)
    } FROM sectors
)
SELECT model, split_part(entry.key, ' ', 1) AS column_name,
       split_part(entry.key, ' ', 2) AS check_name,
       entry.value AS failures, entry.value = 0 AS passed
FROM (SELECT model, unnest(map_entries(failing)) AS entry FROM counts)
