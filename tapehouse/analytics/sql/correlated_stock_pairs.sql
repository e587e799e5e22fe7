WITH moves AS (
    SELECT symbol, sector, price_date, price_change_pct::DOUBLE AS move
    FROM $positive_returns
    JOIN raw_stocks USING (symbol)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.sector,
       count(*) AS common_days, corr(a.move, b.move) AS correlation
FROM moves a
JOIN moves b ON a.sector = b.sector AND a.price_date = b.price_date AND a.symbol < b.symbol
GROUP BY ALL
HAVING common_days >= 60 AND correlation >= 0.8
   AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
