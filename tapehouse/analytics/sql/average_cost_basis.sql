WITH RECURSIVE steps AS MATERIALIZED (
    SELECT account_id, symbol, shares, price::DOUBLE AS price,
           row_number() OVER (PARTITION BY account_id, symbol ORDER BY traded_at, trade_id) AS nth
    FROM $signed_trades
    WHERE price > 0 AND traded_at IS NOT NULL
),
states (account_id, symbol, nth, held, mean_cost, profit, uncovered) AS (
    SELECT DISTINCT account_id, symbol, 0::BIGINT, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::BIGINT
    FROM steps
    UNION ALL
    SELECT t.account_id, t.symbol, t.nth,
           greatest(held + shares, 0),
           if(shares > 0, (held * mean_cost + shares * price) / (held + shares), mean_cost),
           profit + if(shares < 0, least(-shares, held) * (price - mean_cost), 0),
           uncovered + greatest(-shares - held, 0)
    FROM states s
    JOIN steps t ON t.account_id = s.account_id AND t.symbol = s.symbol AND t.nth = s.nth + 1
)
SELECT account_id, symbol, held AS shares_held, if(held > 0, mean_cost, NULL) AS average_cost,
       profit AS realized_profit, uncovered AS uncovered_quantity
FROM states
QUALIFY nth = max(nth) OVER (PARTITION BY account_id, symbol)
