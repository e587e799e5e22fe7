-- Core holds staging's rows under fewer checks.
SELECT core_model AS model, column_name, check_name, failures, passed
FROM $staging_quality_report
JOIN (VALUES
    ('stg_stocks', 'dim_stocks'), ('stg_accounts', 'dim_accounts'), ('stg_orders', 'fct_orders'),
    ('stg_trades', 'fct_trades'), ('stg_daily_prices', 'fct_daily_prices')
) layers (model, core_model) USING (model)
WHERE CASE core_model
    WHEN 'dim_stocks' THEN check_name <> 'accepted_values'
    WHEN 'dim_accounts' THEN column_name <> 'user_name'
    WHEN 'fct_orders' THEN column_name NOT IN ('order_type', 'status', 'order_amount')
    WHEN 'fct_trades' THEN column_name IN ('trade_id', 'account_id', 'symbol', 'total_amount')
    ELSE check_name <> 'not_null' OR column_name IN ('price_id', 'symbol', 'price_date')
END
