WITH all_trades AS (
    SELECT * FROM raw_trades
    UNION ALL BY NAME
    SELECT * FROM $typed_trade_feed ANTI JOIN raw_trades USING (trade_id)
    WHERE NOT bad AND trade_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY trade_id)
)
SELECT * FROM (WITH raw_trades AS (FROM all_trades) FROM $mart_daily_trading)
