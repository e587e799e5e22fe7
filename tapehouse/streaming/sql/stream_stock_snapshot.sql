SELECT symbol, price_date AS latest_price_date, close_price AS latest_close_price,
       price_change AS latest_price_change, price_change_pct AS latest_price_change_pct,
       count(*) OVER bars AS total_days,
       max(high_price) OVER bars AS all_time_high,
       min(low_price) OVER bars AS all_time_low,
       (sum(volume) OVER bars)::BIGINT AS total_volume
FROM $staged_prices
WINDOW bars AS (PARTITION BY symbol)
QUALIFY price_date = max(price_date) OVER bars
