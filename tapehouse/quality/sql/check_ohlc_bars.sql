SELECT id AS price_id, symbol, price_date,
       (high_price < greatest(low_price, open_price) OR close_price < low_price) IS TRUE
           AS fails_standard
FROM raw_daily_prices
WHERE high_price < greatest(low_price, open_price, close_price)
   OR low_price > least(open_price, close_price)
