-- The bars of sound payloads, with prices as text, and whether their payload loads.
WITH series AS (
    SELECT DISTINCT payload_id, symbol, fetch_date,
           if(json_valid(body), body, 'null') -> '/Time Series (Daily)' AS days
    FROM price_payloads
    WHERE payload_id IN (SELECT payload_id FROM $classify_payloads WHERE status = 'ok')
),
entries AS (
    SELECT payload_id, symbol, fetch_date, entry.key AS day, entry.value ->> '/5. volume' AS shares,
           entry.value ->> ['/1. open', '/2. high', '/3. low', '/4. close'] AS prices
    FROM series, json_each(days) entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY payload_id, entry.key)
)
SELECT payload_id, symbol, fetch_date, TRY_CAST(day AS DATE) AS price_date, prices,
       TRY_CAST(shares AS BIGINT) AS volume,
       symbol IN (SELECT symbol FROM raw_stocks)
           AND bool_and(list_count(TRY_CAST(prices AS DECIMAL(10, 2)[])) = 4) OVER payload AS loads
FROM entries
WINDOW payload AS (PARTITION BY payload_id)
QUALIFY bool_and(coalesce(
    day SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND price_date IS NOT NULL
    AND shares SIMILAR TO '[+-]?[0-9]+' AND volume IS NOT NULL
    AND len([p FOR p IN prices IF p SIMILAR TO '[+-]?[0-9]+([.][0-9]*)?']) = 4, false)) OVER payload
