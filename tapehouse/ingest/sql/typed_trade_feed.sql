SELECT line_no, trade_id, order_id, account_id, symbol, trade_type,
       shares AS quantity, each_share AS price, booked AS total_amount, executed AS traded_at,
       coalesce(greatest(length(trade_id), length(order_id), length(account_id)) > 20
                OR greatest(length(symbol), length(trade_type)) > 10
                OR (quantity IS NOT NULL AND shares IS NULL)
                OR (price IS NOT NULL AND each_share IS NULL)
                OR (total_amount IS NOT NULL AND booked IS NULL) OR executed IS NULL, false) AS bad
FROM (
    SELECT DISTINCT trade_feed.*,
           if(quantity SIMILAR TO whole_number, TRY_CAST(quantity AS INTEGER), NULL) AS shares,
           if(price SIMILAR TO amount, TRY_CAST(price AS DECIMAL(10, 2)), NULL) AS each_share,
           if(total_amount SIMILAR TO amount, TRY_CAST(total_amount AS DECIMAL(15, 2)), NULL)
               AS booked,
           CASE WHEN traded_at IS NULL THEN TIMESTAMP '2024-07-04'
                WHEN traded_at SIMILAR TO moment THEN TRY_CAST(trim(traded_at) AS TIMESTAMP)
           END AS executed
    FROM trade_feed, $feed_patterns
)
