SELECT a.account_id, a.user_name, a.account_type, a.balance,
       count(t.trade_id) AS total_trades,
       coalesce(sum(t.total_amount), 0)::DECIMAL(25, 2) AS total_traded_amount,
       min(t.traded_at) AS first_trade_at,
       max(t.traded_at) AS last_trade_at
FROM raw_accounts a
LEFT JOIN raw_trades t ON t.account_id = a.account_id
GROUP BY ALL
