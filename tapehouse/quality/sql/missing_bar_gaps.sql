WITH grid AS (
    SELECT symbol, unnest((SELECT list(DISTINCT price_date) FROM raw_daily_prices)) AS price_date
    FROM (SELECT DISTINCT symbol FROM raw_daily_prices)
),
marked AS (
    SELECT symbol, price_date, id,
           count(id) OVER (PARTITION BY symbol ORDER BY price_date) AS bars_so_far
    FROM grid
    LEFT JOIN raw_daily_prices USING (symbol, price_date)
)
SELECT symbol, min(price_date) AS gap_start, max(price_date) AS gap_end, count(*) AS missing_days,
       max(price_date) = (SELECT max(price_date) FROM raw_daily_prices) AS still_open
FROM marked
WHERE id IS NULL AND bars_so_far > 0
GROUP BY symbol, bars_so_far
