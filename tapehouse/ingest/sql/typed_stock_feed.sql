SELECT DISTINCT line_no, symbol, company_name,
       coalesce(length(symbol) > 10 OR length(company_name) > 100 OR length(sector) > 50
                OR length(exchange) > 20 OR created_at NOT SIMILAR TO moment
                OR (created_at IS NOT NULL AND TRY_CAST(created_at AS TIMESTAMP) IS NULL),
                false) AS bad
FROM stock_feed, $feed_patterns
