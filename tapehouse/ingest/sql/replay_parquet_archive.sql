-- Rows may get any distinct ids, so theirs is null here.
WITH usable AS (
    SELECT * FROM $rounded_archive SEMI JOIN raw_stocks USING (symbol)
    QUALIFY bool_and(fits) OVER (PARTITION BY symbol, fetch_date)
)
SELECT NULL::BIGINT AS id, * EXCLUDE (fits)
FROM usable
QUALIFY fetch_date = min(fetch_date) OVER (PARTITION BY symbol, price_date)
