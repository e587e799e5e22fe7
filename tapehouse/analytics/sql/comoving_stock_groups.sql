WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM $correlated_stock_pairs
),
reached (symbol, peer) AS (
    SELECT symbol, symbol FROM raw_stocks
    UNION
    SELECT symbol, there FROM reached JOIN links ON here = peer
)
SELECT symbol, sector, min(peer) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE here = symbol) AS links
FROM raw_stocks
JOIN reached USING (symbol)
GROUP BY symbol, sector
