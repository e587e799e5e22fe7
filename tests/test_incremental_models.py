"""Tests for the price fact and daily trading mart with late data, reruns and interruptions."""

from decimal import Decimal
from pathlib import Path

import pytest

from tapehouse.ingest import feeds
from tapehouse.models.core import PRICE_FACT
from tapehouse.models.late_trades import merge_late_trades
from tapehouse.models.price_fact import (
    backfill_price_fact,
    load_price_fact,
    merge_restatements,
)
from tapehouse.models.staging import stg_daily_prices
from tapehouse.models.trade_marts import DAILY_TRADING, mart_daily_trading
from tapehouse.sources import schemas
from tapehouse.sources.table import Table
from tests import golden
from tests.builders import LOADED_AT, make_dataframe, store
from tests.compare import collect_sorted_rows
from tests.faults import stopped_at

NEWER_BARS = [(7, "AAA", "2024-04-02"), (8, "AAA", "2024-05-02")]
LATE_ARRIVING_BARS = [(9, "BBB", "2024-04-01"), (10, "CCC", "2024-03-15")]


def stage_bars(spark, bars):
    return stg_daily_prices(make_dataframe(spark, schemas.RAW_DAILY_PRICES, bars))


def ids(fact: Table) -> list[int]:
    return sorted(row.price_id for row in fact.read().collect())


@pytest.fixture
def fact(spark, warehouse) -> Table:
    table = warehouse.table(PRICE_FACT)
    load_price_fact(table, stage_bars(spark, golden.BARS))
    return table


def test_late_arriving_bars_are_skipped_until_backfill(spark, fact):
    load_price_fact(
        fact, stage_bars(spark, golden.BARS + NEWER_BARS[:1] + LATE_ARRIVING_BARS)
    )
    assert ids(fact) == [1, 2, 3, 4, 5, 6, 7]

    all_bars = stage_bars(spark, golden.BARS + NEWER_BARS + LATE_ARRIVING_BARS)
    inserted = backfill_price_fact(fact, all_bars)
    assert collect_sorted_rows(inserted.select("price_id", "late")) == [
        (8, False),
        (9, True),
        (10, True),
    ]
    assert backfill_price_fact(fact, all_bars).isEmpty()
    assert collect_sorted_rows(fact.read()) == collect_sorted_rows(all_bars)


def test_incremental_load_into_empty_fact_inserts_all_bars(spark, fact):
    load_price_fact(fact, stage_bars(spark, []), full_refresh=True)
    assert fact.exists() and ids(fact) == []
    load_price_fact(fact, stage_bars(spark, golden.BARS))
    assert ids(fact) == [1, 2, 3, 4, 5, 6]


def test_retry_after_partial_append_recovers_bars_below_high_water_mark(
    spark, warehouse, fact
):
    bars = stage_bars(spark, golden.BARS + NEWER_BARS)
    files_before = set(Path(fact.path).glob("month=202404/*.parquet"))
    with stopped_at(Table, "_publish_merge", after=True):
        load_price_fact(fact, bars)
    for uncommitted_file in (
        set(Path(fact.path).glob("month=202404/*.parquet")) - files_before
    ):
        uncommitted_file.unlink()
    assert ids(fact) == [1, 2, 3, 4, 5, 6, 8]

    load_price_fact(warehouse.table(PRICE_FACT), bars)
    assert ids(fact) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_restatement_merge_preserves_ids_and_is_idempotent(spark, warehouse, fact):
    archived_bars = make_dataframe(
        spark,
        schemas.ARCHIVED_BARS,
        [
            ("AAA", "2024-03-29", "2024-03-28", 32, 33, 31, 30, 1),
            ("AAA", "2024-03-30", "2024-03-28", 32, 33, 31, 32.995, 2),
            ("AAA", "2024-03-31", "2024-03-28", 32, 33, None, 99, 3),
            ("AAA", "2024-03-30", "2024-03-27", 1, 1, 1, 1, 4),
        ],
    )
    with stopped_at(Table, "_publish_merge"):
        merge_restatements(fact, archived_bars, LOADED_AT)
    merged_rows = collect_sorted_rows(warehouse.table(PRICE_FACT).read())
    merge_restatements(fact, archived_bars, LOADED_AT)
    assert collect_sorted_rows(fact.read()) == merged_rows and len(merged_rows) == 7

    restated, inserted = fact.read().filter("volume < 10").orderBy("volume").collect()
    assert (restated.price_id, restated.created_at) == (3, None)
    assert (restated.close_price, restated.price_change_pct) == (33, Decimal("3.125"))
    assert inserted.price_id > 6 and inserted.created_at == LOADED_AT


def test_later_raw_load_does_not_collide_with_archived_bar_ids(spark, fact):
    archived_bars = [
        (f"OLD{n}", "2024-03-30", "2024-03-27", 1, 1, 1, 1, 4) for n in range(600)
    ]
    merge_restatements(
        fact, make_dataframe(spark, schemas.ARCHIVED_BARS, archived_bars), LOADED_AT
    )
    newer_bars = [(7 + n, f"NEW{n}", "2024-04-02") for n in range(2_000)]
    load_price_fact(fact, stage_bars(spark, golden.BARS + newer_bars))
    assert len(set(ids(fact))) == len(golden.BARS) + len(archived_bars) + len(
        newer_bars
    )


def test_late_trade_merge_is_idempotent_across_interruptions(spark, warehouse):
    store(warehouse, schemas.RAW_STOCKS, golden.STOCKS)
    store(warehouse, schemas.RAW_TRADES, golden.TRADES)
    feed = make_dataframe(
        spark,
        schemas.TRADE_FEED,
        [
            (1, "TRD1", None, None, "AAA", "buy", 999, 9, 9, "2024-03-29 10:00:00"),
            (2, "TRD4", None, None, "AAA", "buy", "many", 9, 9, "2024-03-29 10:00:00"),
            (3, "TRD4", None, None, "AAA", "buy", 1, 4, 4, "2024-03-29 10:00:00"),
            (4, "TRD5", None, "UNKNOWN", None, "buy", 1, 4, 4, None),
        ],
    )
    for failure_point in ((Table, "_publish_merge"), (feeds, "store")):
        with stopped_at(*failure_point):
            merge_late_trades(warehouse, feed, LOADED_AT)
    for _ in range(2):
        merge_late_trades(warehouse, feed, LOADED_AT)

    trades = warehouse.read(schemas.RAW_TRADES)
    stocks = warehouse.read(schemas.RAW_STOCKS)
    assert trades.count() == 5
    assert collect_sorted_rows(warehouse.read(DAILY_TRADING)) == collect_sorted_rows(
        mart_daily_trading(trades, stocks)
    )
    quarantined = warehouse.read(feeds.quarantine_of(schemas.RAW_TRADES))
    assert collect_sorted_rows(quarantined.select("line_no", "defect_columns")) == [
        (2, "quantity")
    ]
