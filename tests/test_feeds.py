"""Tests for text feed ingestion. The malformed values are synthetic."""

from decimal import Decimal

from pyspark.sql import functions as F

from tapehouse.ingest import feeds
from tapehouse.ingest.trades import derive_trades
from tapehouse.sources.schemas import (
    FEED_TARGET_TABLES,
    FEED_BY_TABLE,
    RAW_ORDERS,
    RAW_TRADES,
)
from tests import golden
from tests.builders import LOADED_AT, make_dataframe
from tests.compare import collect_sorted_rows
from tests.faults import stopped_at

FEED_ROWS = {
    "raw_stocks": [(1, "AAA", None), (2, "AAA", "Alpha Co"), (3, "AAA", "Renamed")],
    "raw_accounts": [(1, "ACC1", ""), (1, "ACC1", "")],
    "raw_orders": [
        (1, "ORD1", "ACC1", "AAA", "buy", "1.5", "1,00"),
        (2, "ORD1", "ACC2", "aaa", "buy", "2", "2.00"),
        (3, "ORD1", "ACC1", "AAA", "buy", " 3 ", "2.995"),
        (4, "ORD1", "ACC2", "AAA", "buy", "4", "4.00"),
        (5, None, "ACC1", "AAA"),
        (6, "ORD2", "ACC2"),
    ],
    "raw_trades": [(1, "TRD1", "ORD1"), (2, "TRD2", "ORD2"), (3, "TRD3", None)],
}


def load(warehouse) -> dict[str, list[str]]:
    feed_dfs = {
        name: make_dataframe(warehouse.spark, FEED_BY_TABLE[name], rows)
        for name, rows in FEED_ROWS.items()
    }
    outcomes = {}
    for row in sorted(
        feeds.load_reference_data(warehouse, feed_dfs, LOADED_AT).collect()
    ):
        outcomes.setdefault(row.table_name, []).append(row.outcome)
    return outcomes


def snapshot_tables(warehouse) -> list:
    tables = (*FEED_TARGET_TABLES, *map(feeds.quarantine_of, FEED_TARGET_TABLES))
    return [collect_sorted_rows(warehouse.read(spec)) for spec in tables]


def test_load_keeps_first_valid_row_per_key_and_is_idempotent(warehouse):
    assert load(warehouse) == {
        "raw_stocks": ["missing_value", "inserted", "duplicate"],
        "raw_accounts": ["inserted"],
        "raw_orders": [
            "bad_value",
            "orphan",
            "inserted",
            "duplicate",
            "missing_value",
            "orphan",
        ],
        "raw_trades": ["inserted", "orphan", "inserted"],
    }
    assert collect_sorted_rows(warehouse.read(RAW_ORDERS)) == [
        ("ORD1", "ACC1", "AAA", "buy", 3, Decimal("3.00"), None, LOADED_AT)
    ]
    quarantined_df = warehouse.read(feeds.quarantine_of(RAW_ORDERS))
    assert collect_sorted_rows(
        quarantined_df.select("line_no", "defect", "defect_columns", "price")
    ) == [
        (1, "bad_value", "quantity,price", "1,00"),
        (2, "orphan", "account_id,symbol", "2.00"),
        (4, "orphan", "account_id", "4.00"),
        (5, "missing_value", "order_id", None),
        (6, "orphan", "account_id", None),
    ]

    before = snapshot_tables(warehouse)
    assert not any("inserted" in outcomes for outcomes in load(warehouse).values())
    assert snapshot_tables(warehouse) == before


def test_load_interrupted_after_parent_tables_completes_on_restart(warehouse):
    with stopped_at(feeds, "store", after=True):
        load(warehouse)
    load(warehouse)
    assert [len(rows) for rows in snapshot_tables(warehouse)] == [
        1,
        1,
        1,
        2,
        1,
        0,
        5,
        1,
    ]


def test_partial_fill_uses_supplied_quantity(spark):
    trades_df = derive_trades(
        make_dataframe(spark, RAW_ORDERS, golden.ORDERS), F.lit(10)
    )
    assert collect_sorted_rows(trades_df) == collect_sorted_rows(
        make_dataframe(spark, RAW_TRADES, golden.TRADES)
    )
