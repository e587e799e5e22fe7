WITH typed AS (
    SELECT DISTINCT line_no,
           if(length(f.order_id) <= 20, f.order_id, NULL) AS order_id,
           if(length(f.account_id) <= 20, f.account_id, NULL) AS account_id,
           if(length(f.symbol) <= 10, f.symbol, NULL) AS symbol,
           if(length(f.order_type) <= 10, f.order_type, NULL) AS order_type,
           if(f.quantity SIMILAR TO whole_number, TRY_CAST(f.quantity AS INTEGER), NULL)
               AS quantity,
           if(f.price SIMILAR TO amount, TRY_CAST(f.price AS DECIMAL(10, 2)), NULL) AS price,
           if(length(f.status) <= 20, f.status, NULL) AS status,
           CASE WHEN f.created_at IS NULL THEN TIMESTAMP '2024-07-04'
                WHEN f.created_at SIMILAR TO moment THEN TRY_CAST(trim(f.created_at) AS TIMESTAMP)
           END AS created_at,
           f AS sent
    FROM order_feed f, $feed_patterns
)
SELECT * EXCLUDE (sent),
       concat_ws(',',
           if(order_id IS NULL AND sent.order_id IS NOT NULL, 'order_id', NULL),
           if(account_id IS NULL AND sent.account_id IS NOT NULL, 'account_id', NULL),
           if(symbol IS NULL AND sent.symbol IS NOT NULL, 'symbol', NULL),
           if(order_type IS NULL AND sent.order_type IS NOT NULL, 'order_type', NULL),
           if(quantity IS NULL AND sent.quantity IS NOT NULL, 'quantity', NULL),
           if(price IS NULL AND sent.price IS NOT NULL, 'price', NULL),
           if(status IS NULL AND sent.status IS NOT NULL, 'status', NULL),
           if(created_at IS NULL, 'created_at', NULL)) AS bad_columns
FROM typed
