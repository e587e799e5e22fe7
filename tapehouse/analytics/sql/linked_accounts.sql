WITH RECURSIVE traits AS MATERIALIZED (
    SELECT account_id, kind,
           translate(trim(trait, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS trait
    FROM (UNPIVOT (SELECT account_id, email, user_name FROM raw_accounts)
          ON email, user_name INTO NAME kind VALUE trait)
    WHERE trim(trait, ' ') <> ''
),
reached (account_id, member) AS (
    SELECT account_id, account_id FROM raw_accounts
    UNION
    SELECT r.account_id, theirs.account_id
    FROM reached r
    JOIN traits mine ON mine.account_id = r.member
    JOIN traits theirs USING (kind, trait)
)
SELECT r.account_id, min(member) AS group_id, count(*) AS group_size,
       coalesce(sum(balance), 0)::DECIMAL(25, 2) AS group_balance,
       sum(total_traded_amount)::DECIMAL(25, 2) AS group_traded_amount
FROM reached r
JOIN $mart_account_summary m ON m.account_id = r.member
GROUP BY ALL
