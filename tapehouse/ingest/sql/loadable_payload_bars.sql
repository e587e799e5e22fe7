SELECT symbol, price_date,
       TRY_CAST(prices[1] AS DECIMAL(10, 2)) AS open_price,
       TRY_CAST(prices[2] AS DECIMAL(10, 2)) AS high_price,
       TRY_CAST(prices[3] AS DECIMAL(10, 2)) AS low_price,
       TRY_CAST(prices[4] AS DECIMAL(10, 2)) AS close_price,
       volume, fetch_date, payload_id
FROM $sound_payload_bars
WHERE loads
