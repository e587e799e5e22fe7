WITH per_stock AS (
    SELECT s.symbol, s.sector, s.exchange,
           avg(close_price) AS mean_close,
           max(high_price) AS high,
           min(low_price) AS low,
           sum(volume) AS shares,
           sum(volume) FILTER (price_date >= DATE '2024-05-29') AS recent_shares,
           avg(price_change_pct) FILTER (price_date >= DATE '2024-05-29') AS mean_move,
           stddev_samp(price_change_pct) FILTER (price_date >= DATE '2024-05-29') AS spread
    FROM raw_stocks s
    LEFT JOIN $staged_prices p ON p.symbol = s.symbol
    GROUP BY ALL
)
SELECT sector, exchange,
       count(*) AS stock_count,
       round(avg(mean_close)::DECIMAL(30, 10), 2)::DECIMAL(10, 2) AS sector_avg_price,
       max(high) AS sector_all_time_high,
       min(low) AS sector_all_time_low,
       sum(shares)::BIGINT AS total_volume,
       sum(recent_shares)::BIGINT AS recent_30d_volume,
       round(avg(mean_move)::DECIMAL(30, 12), 4)::DECIMAL(20, 4) AS avg_daily_return_pct,
       round(avg(spread)::DECIMAL(30, 12), 4)::DECIMAL(20, 4) AS avg_volatility_pct
FROM per_stock
GROUP BY ALL
