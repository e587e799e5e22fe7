SELECT *, open_price + high_price + low_price + close_price IS NOT NULL AS fits
FROM (
    SELECT symbol, price_date, TRY_CAST(COLUMNS('_price')::VARCHAR AS DECIMAL(10, 2)),
           volume, fetch_date
    FROM archived_bars
)
