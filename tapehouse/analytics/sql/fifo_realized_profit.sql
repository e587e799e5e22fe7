-- Each trade covers a range of share numbers on its side; buys and sells match where they overlap.
WITH lots AS (
    SELECT *, (sum(quantity) OVER (PARTITION BY account_id, symbol, trade_type
                                   ORDER BY traded_at, trade_id))::BIGINT AS upto
    FROM $signed_trades
    WHERE price > 0 AND traded_at IS NOT NULL
),
pairs AS (
    SELECT account_id, symbol, s.price - b.price AS gain,
           least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity) AS paired
    FROM lots b
    JOIN lots s USING (account_id, symbol)
    WHERE b.trade_type = 'buy' AND s.trade_type = 'sell' AND paired > 0
),
realized AS (
    SELECT account_id, symbol, sum(paired) AS paired, sum(paired * gain) AS profit
    FROM pairs
    GROUP BY ALL
)
SELECT account_id, symbol,
       coalesce(paired, 0)::BIGINT AS matched_quantity,
       coalesce(profit, 0)::DECIMAL(31, 2) AS realized_profit,
       sum(shares)::BIGINT AS open_quantity,
       (coalesce(profit, 0) + sum(shares * price))::DECIMAL(31, 2) AS open_cost
FROM lots
LEFT JOIN realized USING (account_id, symbol)
GROUP BY account_id, symbol, paired, profit
