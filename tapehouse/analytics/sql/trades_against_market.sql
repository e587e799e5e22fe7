SELECT t.trade_id, t.symbol, t.price, c.price_date AS prior_date, c.close_price AS prior_close,
       (sign(paid - cents) * ((abs(paid - cents) * 2000000 + cents) // (2 * cents))
        * 0.0001)::DECIMAL(20, 4) AS deviation_pct,
       if(b.low_price <= b.high_price, t.price < b.low_price OR t.price > b.high_price, NULL)
           AS outside_range
FROM (SELECT *, traded_at::DATE AS day, (price * 100)::BIGINT AS paid FROM raw_trades) t
ASOF LEFT JOIN $positive_closes c ON c.symbol = t.symbol AND t.day > c.price_date
LEFT JOIN raw_daily_prices b ON b.symbol = t.symbol AND b.price_date = t.day
