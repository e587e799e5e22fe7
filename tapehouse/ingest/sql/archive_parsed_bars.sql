SELECT symbol, fetch_date, price_date,
       TRY_CAST(prices[1] AS DOUBLE) AS open_price, TRY_CAST(prices[2] AS DOUBLE) AS high_price,
       TRY_CAST(prices[3] AS DOUBLE) AS low_price, TRY_CAST(prices[4] AS DOUBLE) AS close_price,
       volume
FROM $sound_payload_bars
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY symbol, fetch_date)
