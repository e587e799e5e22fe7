SELECT * FROM raw_accounts
UNION ALL
SELECT account_id, user_name, email, account_type, balance, created_at
FROM $typed_account_feed ANTI JOIN raw_accounts USING (account_id)
WHERE NOT bad AND account_id IS NOT NULL AND user_name IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY account_id)
