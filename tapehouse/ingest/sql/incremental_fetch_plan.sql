WITH wanted AS (SELECT DISTINCT price_date FROM raw_daily_prices ORDER BY price_date DESC LIMIT 100)
SELECT symbol,
       count(*) AS missing_days,
       min(price_date) AS first_missing_date,
       max(price_date) AS last_missing_date,
       (SELECT max(fetch_date) FROM archived_bars a WHERE a.symbol = grid.symbol) AS last_fetch_date
FROM (
    SELECT symbol, unnest((SELECT list(price_date) FROM wanted)) AS price_date FROM raw_stocks
) grid
ANTI JOIN archived_bars USING (symbol, price_date)
GROUP BY symbol
