SELECT if(starts_with(order_id, 'ORD'), 'TRD' || order_id[4:], order_id) AS trade_id,
       order_id, account_id, symbol, order_type AS trade_type, shares AS quantity, price,
       (shares * price::DECIMAL(21, 2))::DECIMAL(21, 2) AS total_amount,
       created_at AS traded_at
FROM (
    SELECT *, if(status = 'filled', quantity, ceil(quantity / 2)::INTEGER) AS shares
    FROM raw_orders
    WHERE status IN ('filled', 'partial')
)
