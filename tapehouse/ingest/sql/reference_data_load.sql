WITH stock_lines AS (
    SELECT line_no, symbol AS record_key, bad, symbol IS NULL OR company_name IS NULL AS missing,
           symbol IN (SELECT symbol FROM raw_stocks) AS is_stored, false AS orphan
    FROM $typed_stock_feed
),
stocks AS (
    SELECT symbol FROM raw_stocks
    UNION SELECT record_key FROM stock_lines WHERE NOT (bad OR missing)
),
account_lines AS (
    SELECT line_no, account_id AS record_key, bad,
           account_id IS NULL OR user_name IS NULL AS missing,
           account_id IN (SELECT account_id FROM raw_accounts) AS is_stored, false AS orphan
    FROM $typed_account_feed
),
accounts AS (
    SELECT account_id FROM raw_accounts
    UNION SELECT record_key FROM account_lines WHERE NOT (bad OR missing)
),
order_lines AS (
    SELECT line_no, record_key, bad_columns <> '' AS bad, record_key IS NULL AS missing,
           record_key IN (SELECT order_id FROM raw_orders) AS is_stored,
           (account_id IS NOT NULL AND account_id NOT IN (FROM accounts))
               OR (symbol IS NOT NULL AND symbol NOT IN (FROM stocks)) AS orphan
    FROM $conform_order_feed
    JOIN (SELECT DISTINCT line_no, order_id AS record_key FROM order_feed) USING (line_no)
),
placed AS (
    SELECT order_id FROM raw_orders
    UNION SELECT record_key FROM order_lines WHERE NOT (bad OR missing OR orphan)
),
trade_lines AS (
    SELECT line_no, trade_id AS record_key, bad, trade_id IS NULL AS missing,
           trade_id IN (SELECT trade_id FROM raw_trades) AS is_stored,
           (account_id IS NOT NULL AND account_id NOT IN (FROM accounts))
               OR (symbol IS NOT NULL AND symbol NOT IN (FROM stocks))
               OR (order_id IS NOT NULL AND order_id NOT IN (FROM placed)) AS orphan
    FROM $typed_trade_feed
),
all_lines AS (
    SELECT 'raw_stocks' AS table_name, * FROM stock_lines
    UNION ALL SELECT 'raw_accounts', * FROM account_lines
    UNION ALL SELECT 'raw_orders', * FROM order_lines
    UNION ALL SELECT 'raw_trades', * FROM trade_lines
)
SELECT table_name, line_no, record_key,
       CASE WHEN bad THEN 'bad_value'
            WHEN missing THEN 'missing_value'
            WHEN is_stored OR bool_or(NOT (bad OR missing OR orphan)) OVER earlier THEN 'duplicate'
            WHEN orphan THEN 'orphan'
            ELSE 'inserted' END AS outcome
FROM all_lines
WINDOW earlier AS (PARTITION BY table_name, record_key ORDER BY line_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
