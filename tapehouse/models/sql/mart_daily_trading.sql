SELECT t.traded_at::DATE AS trade_date, t.symbol, s.company_name, s.sector, s.exchange,
       count(*) AS total_trades,
       sum(t.quantity)::BIGINT AS total_quantity,
       sum(t.total_amount)::DECIMAL(25, 2) AS total_amount,
       (sign(sum(price)) * 0.01 * (((abs(sum(price)) * 200)::BIGINT + count(price))
                                   // nullif(2 * count(price), 0)))::DECIMAL(10, 2) AS avg_price
FROM raw_trades t
LEFT JOIN raw_stocks s ON s.symbol = t.symbol
GROUP BY ALL
