WITH grid AS (
    SELECT *, unnest((SELECT list(DISTINCT price_date) FROM raw_daily_prices)) AS as_of
    FROM raw_stocks
),
per_stock AS (
    SELECT as_of, sector, exchange, g.symbol, count(price_id) AS bars, sum(volume) AS shares,
           avg(price_change_pct) AS mean_move, stddev_samp(price_change_pct) AS spread
    FROM grid g
    LEFT JOIN $staged_prices p ON p.symbol = g.symbol AND price_date BETWEEN as_of - 30 AND as_of
    GROUP BY ALL
)
SELECT as_of, sector, exchange, count(*) FILTER (bars > 0) AS priced_stocks,
       sum(shares)::BIGINT AS recent_30d_volume,
       avg(mean_move) AS avg_daily_return_pct, avg(spread) AS avg_volatility_pct
FROM per_stock
GROUP BY ALL
