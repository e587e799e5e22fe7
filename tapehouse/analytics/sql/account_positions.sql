WITH positions AS (
    SELECT account_id, symbol, sum(shares)::BIGINT AS net_quantity,
           sum(-shares * price)::DECIMAL(31, 2) AS net_cash
    FROM $signed_trades
    WHERE price > 0
    GROUP BY ALL
),
latest AS (SELECT DISTINCT ON (symbol) * FROM $positive_closes ORDER BY symbol, price_date DESC)
SELECT account_id, symbol, net_quantity, net_cash, price_date, close_price,
       if(net_quantity = 0, 0, net_quantity * close_price)::DECIMAL(31, 2) AS market_value,
       (net_cash + market_value)::DECIMAL(31, 2) AS total_profit
FROM positions
LEFT JOIN latest USING (symbol)
