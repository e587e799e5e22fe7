WITH loaded AS (
    SELECT created_at::DATE AS load_date, symbol, price_date
    FROM raw_daily_prices
    WHERE created_at IS NOT NULL
), judged AS (
    SELECT *, price_date <= (SELECT max(earlier.price_date) FROM loaded earlier
                             WHERE earlier.load_date < loaded.load_date) AS late
    FROM loaded
)
SELECT load_date, count(*) AS bars_loaded, count(*) FILTER (late) AS late_bars,
       count(DISTINCT symbol) FILTER (late) AS late_symbols,
       max(load_date - price_date)::INTEGER AS longest_delay_days
FROM judged
GROUP BY load_date
