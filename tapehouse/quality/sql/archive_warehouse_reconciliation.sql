WITH earliest AS (
    SELECT * FROM $rounded_archive
    QUALIFY fetch_date = min(fetch_date) OVER (PARTITION BY symbol, price_date)
)
SELECT symbol, price_date, 'different' AS issue,
       concat_ws(',',
           if(a.open_price IS DISTINCT FROM r.open_price, 'open_price', NULL),
           if(a.high_price IS DISTINCT FROM r.high_price, 'high_price', NULL),
           if(a.low_price IS DISTINCT FROM r.low_price, 'low_price', NULL),
           if(a.close_price IS DISTINCT FROM r.close_price, 'close_price', NULL),
           if(a.volume IS DISTINCT FROM r.volume, 'volume', NULL)) AS differing_columns,
       fetch_date
FROM earliest a JOIN raw_daily_prices r USING (symbol, price_date)
WHERE differing_columns <> ''
UNION ALL
SELECT symbol, price_date, 'missing_in_warehouse', NULL, fetch_date
FROM earliest ANTI JOIN raw_daily_prices USING (symbol, price_date)
UNION ALL
SELECT symbol, price_date, 'missing_in_archive', NULL, NULL
FROM raw_daily_prices r ANTI JOIN earliest USING (symbol, price_date)
WHERE price_date BETWEEN (SELECT min(price_date) FROM earliest a WHERE a.symbol = r.symbol)
                     AND (SELECT max(price_date) FROM earliest a WHERE a.symbol = r.symbol)
