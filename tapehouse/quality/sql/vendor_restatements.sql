SELECT later.symbol, later.price_date, later.fetch_date, earlier.fetch_date AS previous_fetch_date,
       earlier.close_price AS previous_close_price, later.close_price,
       earlier.volume AS previous_volume, later.volume,
       later.open_price IS DISTINCT FROM earlier.open_price
           OR later.high_price IS DISTINCT FROM earlier.high_price
           OR later.low_price IS DISTINCT FROM earlier.low_price
           OR later.close_price IS DISTINCT FROM earlier.close_price AS prices_changed
FROM archived_bars later
ASOF JOIN archived_bars earlier
    ON later.symbol = earlier.symbol AND later.price_date = earlier.price_date
    AND later.fetch_date > earlier.fetch_date
WHERE prices_changed OR later.volume IS DISTINCT FROM earlier.volume
