SELECT trade_id, account_id, symbol, traded_at, trade_type, quantity::BIGINT AS quantity,
       if(trade_type = 'buy', 1, -1) * quantity::BIGINT AS shares, price::DECIMAL(19, 2) AS price
FROM raw_trades
WHERE account_id IS NOT NULL AND symbol IS NOT NULL
  AND trade_type IN ('buy', 'sell') AND quantity > 0
