SELECT table_name, cell.key AS column_name, row_key, cell.value::DECIMAL(21, 2) AS bad_value
FROM (
    SELECT table_name, row_key, unnest(map_entries(cells)) AS cell
    FROM (
        SELECT 'raw_accounts' AS table_name, account_id AS row_key,
               MAP {'balance': balance} AS cells
        FROM raw_accounts
        UNION ALL
        SELECT 'raw_orders', order_id,
               MAP {'quantity': quantity, 'price': price, 'order_amount': order_amount}
        FROM $order_fact
        UNION ALL
        SELECT 'raw_trades', trade_id,
               MAP {'quantity': quantity, 'price': price, 'total_amount': total_amount}
        FROM raw_trades
        UNION ALL
        SELECT 'raw_daily_prices', id::VARCHAR,
               MAP {'open_price': open_price, 'high_price': high_price, 'low_price': low_price,
                    'close_price': close_price, 'volume': volume}
        FROM raw_daily_prices
    )
)
WHERE cell.value <= 0
