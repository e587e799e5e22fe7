WITH vendor AS (
    SELECT symbol, price_date, close_price, volume, 'vendor' AS source
    FROM $loadable_payload_bars
    WHERE fetch_date = (SELECT max(fetch_date) FROM price_payloads)
    QUALIFY payload_id = min(payload_id) OVER (PARTITION BY symbol, price_date)
),
offered AS (
    SELECT * FROM vendor
    UNION ALL
    SELECT symbol, price_date, close_price, volume, 'archive'
    FROM $replay_parquet_archive ANTI JOIN vendor USING (symbol)
),
afterwards AS (
    SELECT symbol, price_date, close_price, volume AS added
    FROM offered ANTI JOIN raw_daily_prices USING (symbol, price_date)
    UNION ALL
    SELECT symbol, price_date, close_price, NULL FROM raw_daily_prices
)
SELECT symbol, coalesce(source, 'none') AS source,
       count(added) AS bars_added,
       coalesce(sum(added), 0)::BIGINT AS volume_added,
       max(price_date) AS latest_price_date,
       last(close_price ORDER BY price_date) AS latest_close_price
FROM raw_stocks
LEFT JOIN (SELECT DISTINCT symbol, source FROM offered) USING (symbol)
LEFT JOIN afterwards USING (symbol)
GROUP BY ALL
