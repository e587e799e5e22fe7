SELECT * EXCLUDE (line_no, bad_columns)
FROM $conform_order_feed ANTI JOIN raw_orders USING (order_id)
WHERE bad_columns = '' AND order_id IS NOT NULL
  AND (account_id IS NULL OR account_id IN (SELECT account_id FROM raw_accounts))
  AND (symbol IS NULL OR symbol IN (SELECT symbol FROM raw_stocks))
QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)
