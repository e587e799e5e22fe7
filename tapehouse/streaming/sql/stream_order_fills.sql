SELECT o.order_id, o.created_at, o.quantity,
       count(t.trade_id) AS fills,
       coalesce(sum(t.quantity), 0)::BIGINT AS filled_quantity,
       max(t.traded_at) AS last_fill_at,
       CASE sign(sum(t.quantity) - o.quantity)
           WHEN -1 THEN 'partial' WHEN 0 THEN 'filled' WHEN 1 THEN 'overfilled' ELSE 'unfilled'
       END AS fill_state
FROM raw_orders o
LEFT JOIN raw_trades t
    ON t.order_id = o.order_id AND t.quantity > 0
    AND t.traded_at BETWEEN o.created_at AND o.created_at + INTERVAL 1 HOUR
WHERE o.created_at IS NOT NULL AND o.quantity > 0
GROUP BY o.order_id, o.created_at, o.quantity
