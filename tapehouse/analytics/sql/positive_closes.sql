SELECT symbol, price_date, close_price, (close_price * 100)::BIGINT AS cents
FROM raw_daily_prices
WHERE close_price > 0
