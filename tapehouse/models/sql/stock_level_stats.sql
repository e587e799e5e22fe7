SELECT s.symbol, s.sector, s.exchange,
       nullif(count(price_id), 0) AS total_trading_days,
       sum(volume)::BIGINT AS total_volume,
       avg(price_change_pct) FILTER (price_date >= DATE '2024-05-27') AS avg_daily_return_pct,
       stddev_samp(price_change_pct) FILTER (price_date >= DATE '2024-05-27') AS volatility_pct,
       (sum(volume) FILTER (price_date >= DATE '2024-05-27'))::BIGINT AS recent_volume
FROM raw_stocks s
LEFT JOIN $staged_prices p ON p.symbol = s.symbol
GROUP BY ALL
