WITH counted AS (
    SELECT account_id, account_type, total_amount, traded_at::DATE AS day,
           date_trunc('month', min(traded_at) OVER (PARTITION BY account_id))::DATE AS cohort_month
    FROM raw_trades
    JOIN raw_accounts USING (account_id)
    WHERE traded_at IS NOT NULL
),
sized AS (
    SELECT *, count(DISTINCT account_id) OVER (PARTITION BY account_type, cohort_month) cohort_size
    FROM counted
)
SELECT account_type, cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_since,
       cohort_size,
       count(DISTINCT account_id) AS active_accounts,
       count(DISTINCT account_id) / cohort_size AS retention,
       coalesce(sum(total_amount), 0)::DECIMAL(25, 2) AS traded_amount
FROM sized
GROUP BY 1, 2, 3, 4
