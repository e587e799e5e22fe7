WITH windows AS (
    SELECT *, lag(cents) OVER history AS before,
           list(close_price) OVER (history ROWS 19 PRECEDING) AS last_20,
           list(close_price) OVER (history ROWS 49 PRECEDING) AS last_50,
           max(close_price) OVER (history ROWS BETWEEN 49 PRECEDING AND 1 PRECEDING) AS high
    FROM $positive_closes
    WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
)
SELECT symbol, price_date, close_price,
       (sign(cents - before) * ((abs(cents - before) * 2000000 + before) // (2 * before))
        * 0.0001)::DECIMAL(20, 4) AS close_change_pct,
       if(len(last_20) = 20, list_avg(last_20), NULL) AS mean_20,
       if(len(last_50) = 50, list_avg(last_50), NULL) AS mean_50,
       if(len(last_20) = 20, list_stddev_samp(last_20), NULL) AS stddev_20,
       if(len(last_50) = 50, close_price > high, NULL) AS new_high_50
FROM windows
