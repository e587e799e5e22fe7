SELECT price_date, sector, if(price_change_pct > 0, 'gainer', 'loser') AS direction,
       (row_number() OVER (PARTITION BY price_date, sector, direction
                           ORDER BY abs(price_change_pct) DESC, symbol))::INTEGER AS place,
       symbol, company_name, close_price, price_change_pct
FROM $positive_returns
JOIN raw_stocks USING (symbol)
WHERE sector IS NOT NULL AND price_change_pct <> 0
QUALIFY place <= 5
