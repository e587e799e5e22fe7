WITH latest AS (
    SELECT DISTINCT ON (symbol) * FROM $positive_closes ORDER BY symbol, price_date DESC
),
exposures AS (
    SELECT account_id, symbol, (sum(shares)::BIGINT * close_price)::DOUBLE AS exposure
    FROM $signed_trades
    JOIN latest USING (symbol)
    GROUP BY account_id, symbol, close_price
    HAVING sum(shares) <> 0
),
scenarios AS (
    SELECT *, unnest((SELECT list(DISTINCT price_date) FROM raw_daily_prices)) AS price_date
    FROM exposures
),
losses AS (
    SELECT account_id, price_date, count(*) AS holdings,
           -fsum(exposure * coalesce(price_change_pct, 0)) / 100 AS loss
    FROM scenarios
    LEFT JOIN $positive_returns USING (symbol, price_date)
    GROUP BY ALL
),
worst AS (
    SELECT * FROM losses
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC)
            <= ceil(count(*) OVER (PARTITION BY account_id) / 20)
)
SELECT account_id, holdings, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM worst
GROUP BY ALL
