-- Each relation gets one extra row of nulls, so that an empty one still lists its columns.
WITH staged AS (
    SELECT ['stg_stocks', 'dim_stocks'] AS relations, to_json(t) AS fields
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_stocks UNION ALL BY NAME SELECT NULL AS symbol) t
    UNION ALL
    SELECT ['stg_accounts', 'dim_accounts'], to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_accounts UNION ALL BY NAME SELECT NULL AS email) t
    UNION ALL
    SELECT ['stg_orders', 'fct_orders'], to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM $order_fact UNION ALL BY NAME SELECT NULL AS symbol) t
    UNION ALL
    SELECT ['stg_trades', 'fct_trades'], to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_trades UNION ALL BY NAME SELECT NULL AS symbol) t
    UNION ALL
    SELECT ['stg_daily_prices', 'fct_daily_prices'], to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM $staged_prices UNION ALL BY NAME SELECT NULL AS symbol) t
),
named AS (
    SELECT *, unnest(json_keys(fields)) AS column_name,
           generate_subscripts(json_keys(fields), 1)::INTEGER AS ordinal
    FROM staged
),
profile AS (
    SELECT relations, column_name, ordinal,
           count(*) - 1 AS row_count,
           count(*) - 1 - count(fields ->> column_name) AS null_count,
           sum(TRY_CAST(fields ->> column_name AS DECIMAL(38, 4)))
               FILTER (column_name SIMILAR TO '.*(price|amount|quantity|balance|volume).*') AS total
    FROM named
    GROUP BY ALL
)
SELECT unnest(relations) AS relation, * EXCLUDE (relations) FROM profile
