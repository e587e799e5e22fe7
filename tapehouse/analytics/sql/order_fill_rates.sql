WITH per_order AS (
    SELECT o.order_id, o.status, o.quantity, s.sector, a.account_type,
           date_trunc('month', o.created_at)::DATE AS order_month,
           sum(t.quantity) AS traded,
           min(epoch_us(t.traded_at) - epoch_us(o.created_at)) / 1e6 AS wait
    FROM raw_orders o
    LEFT JOIN raw_stocks s ON s.symbol = o.symbol
    LEFT JOIN raw_accounts a ON a.account_id = o.account_id
    LEFT JOIN raw_trades t ON t.order_id = o.order_id AND t.quantity > 0
    WHERE o.quantity > 0
    GROUP BY ALL
)
SELECT order_month, sector, account_type,
       count(*) AS total_orders,
       count(*) FILTER (status = 'filled') AS filled_orders,
       count(*) FILTER (status = 'partial') AS partial_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       sum(quantity)::BIGINT AS ordered_quantity,
       coalesce(sum(traded), 0)::BIGINT AS traded_quantity,
       traded_quantity / ordered_quantity AS fill_rate,
       median(wait) AS median_wait_seconds
FROM per_order
GROUP BY order_month, sector, account_type
