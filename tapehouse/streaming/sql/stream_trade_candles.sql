SELECT symbol, time_bucket(INTERVAL 5 MINUTES, traded_at) AS window_start,
       first(price ORDER BY traded_at, trade_id) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       last(price ORDER BY traded_at, trade_id) AS close_price,
       sum(quantity)::BIGINT AS volume,
       count(*) AS total_trades,
       (((sum(quantity * (price * 100)::HUGEINT) * 200 + sum(quantity))
         // (2 * sum(quantity)))::BIGINT * 0.0001)::DECIMAL(12, 4) AS weighted_price
FROM raw_trades
WHERE symbol IS NOT NULL AND traded_at IS NOT NULL AND quantity > 0 AND price > 0
GROUP BY ALL
