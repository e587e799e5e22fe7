WITH cells AS (
    SELECT 'raw_stocks' AS table_name, symbol AS row_key,
           unnest(['sector', 'exchange']) AS column_name, unnest([sector, exchange]) AS bad_value
    FROM raw_stocks
    UNION ALL
    SELECT 'raw_accounts', account_id, 'account_type', account_type FROM raw_accounts
    UNION ALL
    SELECT 'raw_orders', order_id, unnest(['order_type', 'status', 'account_id', 'symbol']),
           unnest([order_type, status, account_id, symbol])
    FROM raw_orders
    UNION ALL
    SELECT 'raw_trades', trade_id, unnest(['trade_type', 'order_id', 'account_id', 'symbol']),
           unnest([trade_type, order_id, account_id, symbol])
    FROM raw_trades
    UNION ALL
    SELECT 'raw_daily_prices', id::VARCHAR, 'symbol', symbol FROM raw_daily_prices
),
failing AS (
    SELECT table_name, row_key, column_name FROM $check_not_null
    UNION SELECT table_name, row_key, column_name FROM $check_positive_values
    UNION SELECT table_name, row_key, column_name FROM $check_relationships
    UNION SELECT table_name, row_key, column_name
    FROM cells SEMI JOIN $check_accepted_values USING (table_name, column_name, bad_value)
),
links AS (
    SELECT table_name, row_key, column_name, (parent, bad_value) AS target
    FROM cells
    JOIN (VALUES ('symbol', 'raw_stocks'), ('account_id', 'raw_accounts'), ('order_id', 'raw_orders'))
        AS parents(column_name, parent) USING (column_name)
),
moved_parents AS (
    SELECT (table_name, row_key) AS target FROM failing
    UNION
    SELECT (table_name, row_key) FROM links
    SEMI JOIN (SELECT (table_name, row_key) AS target FROM failing) USING (target)
),
moved AS (
    SELECT *, 'failed_check' AS reason FROM failing
    UNION ALL
    SELECT table_name, row_key, column_name, 'parent_moved'
    FROM links SEMI JOIN moved_parents USING (target) ANTI JOIN failing USING (table_name, row_key)
),
-- With clean staging, only these can still fail a check of the marts.
mart_faults AS (
    SELECT 1 FROM raw_trades
    ANTI JOIN moved ON table_name = 'raw_trades' AND row_key = trade_id
    WHERE traded_at IS NULL
    UNION ALL
    SELECT 1 FROM raw_stocks
    ANTI JOIN moved ON table_name = 'raw_stocks' AND row_key = symbol
    LEFT JOIN (
        FROM raw_daily_prices
        ANTI JOIN moved ON table_name = 'raw_daily_prices' AND row_key = id::VARCHAR
    ) USING (symbol)
    GROUP BY sector
    HAVING count(DISTINCT exchange) > 1 OR count(volume) = 0
)
SELECT table_name, row_key, reason,
       string_agg(column_name, ',' ORDER BY column_name) AS cause_columns,
       if(EXISTS (FROM mart_faults), 'failed', 'passed') AS run_status
FROM moved
GROUP BY table_name, row_key, reason
