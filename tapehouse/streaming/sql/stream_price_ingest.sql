-- Added bars may get any unused id, so theirs is null here.
SELECT NULL::BIGINT AS id, * EXCLUDE (fetch_date, payload_id), TIMESTAMP '2024-07-04' AS created_at
FROM $loadable_payload_bars ANTI JOIN raw_daily_prices USING (symbol, price_date)
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY fetch_date, payload_id) = 1
