WITH documents AS (
    SELECT DISTINCT payload_id, symbol, fetch_date, if(json_valid(body), body, 'null') AS document
    FROM price_payloads
),
statuses AS (
    SELECT * EXCLUDE (document),
           CASE WHEN json_type(document) <> 'OBJECT' THEN 'malformed'
                WHEN 'Note' IN json_keys(document) THEN 'rate_limited'
                WHEN json_type(document, '/Information') = 'VARCHAR'
                     AND regexp_matches(lower(document ->> '/Information'), 'demo|api key')
                    THEN 'invalid_key'
                WHEN 'Information' IN json_keys(document) THEN 'quota_exhausted'
                WHEN 'Time Series (Daily)' IN json_keys(document) THEN 'ok'
                ELSE 'unexpected' END AS status
    FROM documents
)
SELECT *, if(status = 'ok', NULL, status IN ('rate_limited', 'quota_exhausted')) AS retryable
FROM statuses
