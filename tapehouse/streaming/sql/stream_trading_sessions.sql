WITH paused AS (
    SELECT *, created_at > lag(created_at) OVER history + INTERVAL 30 MINUTES AS starts_anew
    FROM $order_fact
    WHERE account_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW history AS (PARTITION BY account_id ORDER BY created_at)
),
numbered AS (
    SELECT *,
           count(*) FILTER (starts_anew) OVER (PARTITION BY account_id ORDER BY created_at) AS nth
    FROM paused
)
SELECT account_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS total_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       coalesce(sum(order_amount), 0)::DECIMAL(31, 2) AS order_amount
FROM numbered
GROUP BY account_id, nth
