SELECT line_no, account_id, user_name, email, account_type, funds AS balance, opened AS created_at,
       coalesce(greatest(length(account_id), length(account_type)) > 20
                OR greatest(length(user_name), length(email)) > 100
                OR (balance IS NOT NULL AND funds IS NULL) OR opened IS NULL, false) AS bad
FROM (
    SELECT DISTINCT account_feed.*,
           if(balance SIMILAR TO amount, TRY_CAST(balance AS DECIMAL(15, 2)), NULL) AS funds,
           CASE WHEN created_at IS NULL THEN TIMESTAMP '2024-07-04'
                WHEN created_at SIMILAR TO moment THEN TRY_CAST(trim(created_at) AS TIMESTAMP)
           END AS opened
    FROM account_feed, $feed_patterns
)
