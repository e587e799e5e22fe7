SELECT symbol, price_date, close_price, price_change_pct
FROM $staged_prices
WHERE open_price > 0 AND close_price > 0
