WITH totals AS (
    SELECT date_trunc('month', traded_at)::DATE AS trade_month, sector, account_id, account_type,
           count(*) AS total_trades, sum(total_amount)::DECIMAL(25, 2) AS total_traded_amount
    FROM raw_trades
    JOIN raw_stocks USING (symbol)
    JOIN raw_accounts USING (account_id)
    WHERE traded_at IS NOT NULL AND total_amount > 0 AND sector IS NOT NULL
    GROUP BY ALL
)
SELECT trade_month, sector,
       (row_number() OVER (peers ORDER BY total_traded_amount DESC, account_id))::INTEGER AS place,
       account_id, account_type, total_trades, total_traded_amount,
       total_traded_amount / sum(total_traded_amount) OVER peers AS amount_share
FROM totals
WINDOW peers AS (PARTITION BY trade_month, sector)
QUALIFY place <= 10
