SELECT b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id, account_id, symbol, quantity,
       epoch_us(s.traded_at) - epoch_us(b.traded_at) AS gap_micros,
       (s.price - b.price)::DECIMAL(12, 2) AS price_difference
FROM raw_trades b
JOIN raw_trades s USING (account_id, symbol, quantity)
WHERE b.trade_type = 'buy' AND s.trade_type = 'sell' AND quantity > 0
  AND abs(gap_micros) <= 300000000
