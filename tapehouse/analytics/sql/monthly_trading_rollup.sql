SELECT date_trunc('month', traded_at)::DATE AS trade_month, level,
       if(level <> 'market', s.exchange, NULL) AS exchange,
       if(level IN ('sector', 'symbol'), s.sector, NULL) AS sector,
       if(level = 'symbol', t.symbol, NULL) AS symbol,
       count(*) AS total_trades,
       coalesce(sum(total_amount), 0)::DECIMAL(25, 2) AS gross_amount,
       (coalesce(sum(total_amount) FILTER (trade_type = 'buy'), 0)
        - coalesce(sum(total_amount) FILTER (trade_type = 'sell'), 0))::DECIMAL(25, 2)
           AS net_buy_amount,
       count(DISTINCT account_id) AS active_accounts
FROM (SELECT *, unnest(['symbol', 'sector', 'exchange', 'market']) AS level FROM raw_trades) t
LEFT JOIN raw_stocks s ON s.symbol = t.symbol
GROUP BY 1, 2, 3, 4, 5
