FROM (
    SELECT 'raw_stocks' AS table_name, line_no, symbol AS record_key,
           concat_ws(',',
               if(sent.company_name IS DISTINCT FROM kept.company_name, 'company_name', NULL),
               if(sent.sector IS DISTINCT FROM kept.sector, 'sector', NULL),
               if(sent.exchange IS DISTINCT FROM kept.exchange, 'exchange', NULL),
               if(TRY_CAST(trim(sent.created_at) AS TIMESTAMP) IS DISTINCT FROM kept.created_at
                  AND sent.created_at IS NOT NULL, 'created_at', NULL)) AS changed_columns
    FROM (SELECT DISTINCT * FROM stock_feed) sent JOIN raw_stocks kept USING (symbol)
    WHERE line_no IN (SELECT line_no FROM $typed_stock_feed WHERE NOT bad)

    UNION ALL
    SELECT 'raw_accounts', line_no, account_id,
           concat_ws(',',
               if(sent.user_name IS DISTINCT FROM kept.user_name, 'user_name', NULL),
               if(sent.email IS DISTINCT FROM kept.email, 'email', NULL),
               if(sent.account_type IS DISTINCT FROM kept.account_type, 'account_type', NULL),
               if(sent.balance IS DISTINCT FROM kept.balance, 'balance', NULL),
               if(sent.created_at IS DISTINCT FROM kept.created_at
                  AND line_no IN (SELECT line_no FROM account_feed WHERE created_at IS NOT NULL),
                  'created_at', NULL))
    FROM $typed_account_feed sent JOIN raw_accounts kept USING (account_id)
    WHERE NOT bad

    UNION ALL
    SELECT 'raw_orders', line_no, order_id,
           concat_ws(',',
               if(sent.account_id IS DISTINCT FROM kept.account_id, 'account_id', NULL),
               if(sent.symbol IS DISTINCT FROM kept.symbol, 'symbol', NULL),
               if(sent.order_type IS DISTINCT FROM kept.order_type, 'order_type', NULL),
               if(sent.quantity IS DISTINCT FROM kept.quantity, 'quantity', NULL),
               if(sent.price IS DISTINCT FROM kept.price, 'price', NULL),
               if(sent.status IS DISTINCT FROM kept.status, 'status', NULL),
               if(sent.created_at IS DISTINCT FROM kept.created_at
                  AND line_no IN (SELECT line_no FROM order_feed WHERE created_at IS NOT NULL),
                  'created_at', NULL))
    FROM $conform_order_feed sent JOIN raw_orders kept USING (order_id)
    WHERE bad_columns = ''

    UNION ALL
    SELECT 'raw_trades', line_no, trade_id,
           concat_ws(',',
               if(sent.order_id IS DISTINCT FROM kept.order_id, 'order_id', NULL),
               if(sent.account_id IS DISTINCT FROM kept.account_id, 'account_id', NULL),
               if(sent.symbol IS DISTINCT FROM kept.symbol, 'symbol', NULL),
               if(sent.trade_type IS DISTINCT FROM kept.trade_type, 'trade_type', NULL),
               if(sent.quantity IS DISTINCT FROM kept.quantity, 'quantity', NULL),
               if(sent.price IS DISTINCT FROM kept.price, 'price', NULL),
               if(sent.total_amount IS DISTINCT FROM kept.total_amount, 'total_amount', NULL),
               if(sent.traded_at IS DISTINCT FROM kept.traded_at
                  AND line_no IN (SELECT line_no FROM trade_feed WHERE traded_at IS NOT NULL),
                  'traded_at', NULL))
    FROM $typed_trade_feed sent JOIN raw_trades kept USING (trade_id)
    WHERE NOT bad
)
WHERE changed_columns <> ''
