WITH fetched AS MATERIALIZED $archive_parsed_bars,
archive_afterwards AS MATERIALIZED (
    SELECT * FROM archived_bars ANTI JOIN fetched USING (symbol, fetch_date)
    UNION ALL BY NAME
    SELECT * FROM fetched
),
prices_afterwards AS MATERIALIZED $daily_price_ingest
SELECT * FROM (
    -- The three reports are those of the input tables, whose names now stand for the new state.
    WITH archived_bars AS (FROM archive_afterwards), raw_daily_prices AS (FROM prices_afterwards)
    SELECT symbol, newest.fetch_date AS last_fetch_date,
           coalesce(missing_days, 0) AS missing_days, first_missing_date,
           coalesce(restated.bars, 0) AS restated_bars,
           count(*) FILTER (issue = 'missing_in_warehouse') AS unloaded_bars,
           count(*) FILTER (issue = 'missing_in_archive') AS unarchived_bars,
           count(*) FILTER (issue = 'different') AS differing_bars
    FROM raw_stocks
    LEFT JOIN (SELECT symbol, max(fetch_date) AS fetch_date FROM archived_bars GROUP BY ALL) newest
        USING (symbol)
    LEFT JOIN $incremental_fetch_plan USING (symbol)
    LEFT JOIN (
        SELECT symbol, count(DISTINCT price_date) AS bars FROM $vendor_restatements GROUP BY ALL
    ) restated USING (symbol)
    LEFT JOIN $archive_warehouse_reconciliation USING (symbol)
    GROUP BY ALL
)
