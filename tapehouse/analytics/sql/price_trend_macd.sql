WITH RECURSIVE bars AS MATERIALIZED (
    SELECT symbol, price_date, close_price::DOUBLE AS price,
           row_number() OVER (PARTITION BY symbol ORDER BY price_date) AS nth
    FROM $positive_closes
),
smoothed (symbol, price_date, nth, ema_12, ema_26, macd_signal) AS (
    SELECT symbol, price_date, nth, price, price, 0::DOUBLE FROM bars WHERE nth = 1
    UNION ALL
    SELECT b.symbol, b.price_date, b.nth,
           ema_12 + (price - ema_12) * 2 / 13 AS fast,
           ema_26 + (price - ema_26) * 2 / 27 AS slow,
           macd_signal + (fast - slow - macd_signal) * 2 / 10
    FROM smoothed s
    JOIN bars b ON b.symbol = s.symbol AND b.nth = s.nth + 1
)
SELECT symbol, price_date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM smoothed
