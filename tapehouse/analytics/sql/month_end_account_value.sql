WITH month_ends AS (
    SELECT max(price_date) AS valuation_date FROM raw_daily_prices GROUP BY last_day(price_date)
),
positions AS (
    SELECT account_id, symbol, valuation_date, sum(shares)::BIGINT AS held
    FROM $signed_trades
    JOIN month_ends ON traded_at::DATE <= valuation_date
    GROUP BY ALL
)
SELECT account_id, valuation_date,
       count(*) FILTER (held <> 0) AS open_positions,
       count(*) FILTER (held <> 0 AND close_price IS NULL) AS unpriced_positions,
       coalesce(sum(held * close_price) FILTER (held > 0), 0)::DECIMAL(31, 2) AS long_value,
       coalesce(sum(held * close_price) FILTER (held < 0), 0)::DECIMAL(31, 2) AS short_value
FROM positions p
ASOF LEFT JOIN $positive_closes c ON c.symbol = p.symbol AND valuation_date >= price_date
GROUP BY ALL
