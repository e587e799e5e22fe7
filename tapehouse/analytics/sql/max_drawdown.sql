WITH bars AS (
    SELECT *, max(cents) OVER (PARTITION BY symbol ORDER BY price_date) AS peak
    FROM $positive_closes
),
troughs AS (
    SELECT * FROM bars
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY cents / peak, price_date) = 1
)
SELECT t.symbol,
       (((t.peak - t.cents) * 2000000 + t.peak) // (2 * t.peak) * 0.0001)::DECIMAL(20, 4)
           AS max_drawdown_pct,
       min(b.price_date) FILTER (b.cents = t.peak) AS peak_date,
       if(t.cents < t.peak, t.price_date, NULL) AS trough_date,
       min(b.price_date) FILTER (b.cents >= t.peak AND b.price_date > t.price_date) AS recovery_date
FROM troughs t
LEFT JOIN bars b ON b.symbol = t.symbol AND t.cents < t.peak
GROUP BY ALL
