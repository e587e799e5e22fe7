-- Inserted bars may get any unused id, so theirs is null here.
WITH newest AS (
    SELECT * FROM $rounded_archive
    WHERE fits
    QUALIFY fetch_date = max(fetch_date) OVER (PARTITION BY symbol, price_date)
),
merged AS (
    SELECT r.id, n.symbol, n.price_date, n.open_price, n.high_price, n.low_price, n.close_price,
           n.volume, if(r.id IS NULL, TIMESTAMP '2024-07-04', r.created_at) AS created_at
    FROM newest n
    LEFT JOIN raw_daily_prices r USING (symbol, price_date)
    UNION ALL
    SELECT * FROM raw_daily_prices ANTI JOIN newest USING (symbol, price_date)
)
SELECT * FROM (WITH raw_daily_prices AS (FROM merged) FROM $staged_prices)
