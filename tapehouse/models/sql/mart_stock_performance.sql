SELECT s.symbol, s.company_name, s.sector, s.exchange,
       max(price_date) AS latest_price_date,
       last(close_price ORDER BY price_date) AS latest_close_price,
       last(price_change ORDER BY price_date) AS latest_price_change,
       last(price_change_pct ORDER BY price_date) AS latest_price_change_pct,
       avg(close_price) AS avg_close_price,
       max(high_price) AS all_time_high,
       min(low_price) AS all_time_low,
       sum(volume)::BIGINT AS total_volume
FROM raw_stocks s
LEFT JOIN $staged_prices p ON p.symbol = s.symbol
GROUP BY ALL
