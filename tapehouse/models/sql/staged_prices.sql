-- Bars with their intraday move. Decimal division gives a double here, so rounding uses integers.
SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       (close_price - open_price)::DECIMAL(12, 2) AS price_change,
       (sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) * 0.0001)::DECIMAL(20, 4)
           AS price_change_pct,
       created_at
FROM (
    SELECT *,
           ((close_price - open_price) * 100)::BIGINT * 1000000 AS n,
           nullif((open_price * 100)::BIGINT, 0) AS d
    FROM raw_daily_prices
)
