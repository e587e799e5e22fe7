SELECT * FROM raw_daily_prices
UNION ALL
SELECT * FROM $stream_price_ingest
