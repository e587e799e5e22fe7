SELECT order_id, account_id, symbol, order_type, quantity, price,
       (quantity * price::DECIMAL(21, 2))::DECIMAL(21, 2) AS order_amount,
       status, created_at
FROM raw_orders
