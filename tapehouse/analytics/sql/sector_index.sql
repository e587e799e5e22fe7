WITH growths AS (
    SELECT sector, price_date,
           cents / lag(cents) OVER (PARTITION BY symbol ORDER BY price_date) AS growth
    FROM $positive_closes
    JOIN raw_stocks USING (symbol)
    WHERE sector IS NOT NULL
),
days AS (
    SELECT sector, price_date, count(growth) AS constituents, coalesce(avg(growth), 1) daily_growth
    FROM growths
    GROUP BY ALL
)
SELECT *, 100 * product(daily_growth) OVER (PARTITION BY sector ORDER BY price_date) AS index_level
FROM days
