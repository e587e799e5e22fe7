SELECT symbol, period, date_trunc(period, price_date)::DATE AS period_start,
       any_value(open_price ORDER BY price_date) AS open_price,
       max(high_price) AS high_price,
       min(low_price) AS low_price,
       any_value(close_price ORDER BY price_date DESC) AS close_price,
       sum(volume)::BIGINT AS volume,
       count(*) AS trading_days
FROM (SELECT *, unnest(['week', 'month']) AS period FROM raw_daily_prices)
GROUP BY ALL
