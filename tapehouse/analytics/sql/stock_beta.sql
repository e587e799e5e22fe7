WITH paired AS (
    SELECT symbol, price_change_pct::DOUBLE AS own,
           avg(price_change_pct) OVER (PARTITION BY price_date) AS market
    FROM $positive_returns
)
SELECT symbol, count(*) AS observations,
       if(min(market) < max(market), covar_pop(own, market) / var_pop(market), NULL) AS beta,
       avg(own) - beta * avg(market) AS alpha,
       if(min(market) < max(market) AND min(own) < max(own), corr(own, market) ** 2, NULL) r_squared
FROM paired
GROUP BY symbol
HAVING count(*) >= 30
