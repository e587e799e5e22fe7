WITH per_order AS (
    SELECT o.order_id, o.status, o.quantity,
           count(t.trade_id) AS trade_count,
           coalesce(sum(t.quantity), 0)::BIGINT AS traded_quantity,
           bool_or(t.account_id <> o.account_id OR t.symbol <> o.symbol
                   OR t.trade_type <> o.order_type) AS differs,
           bool_or(t.traded_at < o.created_at) AS early,
           bool_or(t.total_amount <> t.quantity * t.price::DECIMAL(21, 2)) AS misbooked
    FROM raw_orders o
    LEFT JOIN raw_trades t ON t.order_id = o.order_id
    GROUP BY ALL
)
SELECT * FROM (
    SELECT order_id,
           unnest([
               if(trade_count = 0 AND status IN ('filled', 'partial'), 'no_trades', NULL),
               if(trade_count > 0 AND status = 'cancelled', 'cancelled_but_traded', NULL),
               if(trade_count > 0 AND status = 'filled' AND traded_quantity < quantity,
                  'underfilled', NULL),
               if(trade_count > 0 AND traded_quantity > quantity, 'overfilled', NULL),
               if(differs, 'details_differ', NULL),
               if(early, 'traded_early', NULL),
               if(misbooked, 'wrong_amount', NULL)
           ]) AS issue,
           trade_count, traded_quantity
    FROM per_order
)
WHERE issue IS NOT NULL
