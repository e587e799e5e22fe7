WITH steps AS (
    SELECT account_id, NULL::BIGINT AS line_no, user_name, email, account_type, balance
    FROM raw_accounts
    UNION
    SELECT account_id, line_no, user_name, email, account_type, balance
    FROM $typed_account_feed
    WHERE NOT bad AND account_id IS NOT NULL AND user_name IS NOT NULL
),
states AS (
    SELECT account_id, line_no, {
               'user_name': user_name,
               'email': last_value(email IGNORE NULLS) OVER so_far,
               'account_type': last_value(account_type IGNORE NULLS) OVER so_far,
               'balance': last_value(balance IGNORE NULLS) OVER so_far
           } AS state
    FROM steps
    WINDOW so_far AS (PARTITION BY account_id ORDER BY line_no NULLS FIRST)
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY account_id ORDER BY line_no NULLS FIRST)
)
SELECT account_id, (row_number() OVER in_turn)::INTEGER AS version, state.*,
       line_no AS from_line, lead(line_no) OVER in_turn AS to_line
FROM changes
WINDOW in_turn AS (PARTITION BY account_id ORDER BY line_no NULLS FIRST)
