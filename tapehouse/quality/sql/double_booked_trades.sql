SELECT order_id, account_id, symbol, trade_type, quantity, price, total_amount, traded_at,
       count(*) AS bookings, min(trade_id) AS first_trade_id, max(trade_id) AS last_trade_id,
       CAST((count(*) - 1) * total_amount AS DECIMAL(25, 2)) AS overstated_amount
FROM raw_trades
WHERE order_id IS NOT NULL AND traded_at IS NOT NULL
GROUP BY order_id, account_id, symbol, trade_type, quantity, price, total_amount, traded_at
HAVING bookings > 1
