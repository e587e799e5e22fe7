"""Tests for stream/batch parity across arrival orders, micro-batch boundaries and restarts."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapehouse.ingest import feeds
from tapehouse.models.trade_marts import DAILY_TRADING
from tapehouse.sources import schemas
from tapehouse.sources.inputs import InputFolder
from tapehouse.sources.schemas import RAW_DAILY_PRICES, RAW_ORDERS, RAW_TRADES
from tapehouse.sources.table import Table
from tapehouse.streaming import candles, fills, loads, marts, runner, sessions
from tests.builders import LOADED_AT, write_input_file
from tests.compare import collect_sorted_rows
from tests.faults import stopped_at


@pytest.fixture
def landing(spark, tmp_path) -> InputFolder:
    return InputFolder(spark, str(tmp_path / "landing"))


@pytest.mark.parametrize(
    "spec", [candles.CANDLES, fills.ORDER_FILLS, sessions.SESSIONS]
)
def test_live_table_is_empty_before_first_batch(warehouse, spec):
    df = warehouse.read(spec)
    assert df.schema == spec.schema and df.isEmpty()


def test_account_summary_stream_can_start_before_first_trade(warehouse, landing):
    write_input_file(Path(landing.path), schemas.RAW_ACCOUNTS, [("K0", "name")])
    Path(landing.location(RAW_TRADES)).mkdir()
    for expected_trade_count in (0, 1):
        marts.maintain_account_summary(
            warehouse, landing.stream(RAW_TRADES), landing.accounts
        )
        assert (
            warehouse.read(marts.LIVE_ACCOUNT_SUMMARY).first().total_trades
            == expected_trade_count
        )
        write_orders_and_trades(landing, [1], [0], "10:00:00")


def test_trade_is_buffered_until_order_arrives_and_counted_once(
    warehouse, landing, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)

    def write_event(spec, **overrides):
        write_input_file(
            Path(landing.path), spec, [{"order_id": "ORD1", "quantity": 5} | overrides]
        )

    def run_stream():
        orders = landing.stream(RAW_ORDERS)
        trades = landing.stream(RAW_TRADES)
        fills.maintain_order_fills(warehouse, orders, trades)
        return collect_sorted_rows(
            warehouse.read(fills.ORDER_FILLS).select("order_id", "fills", "fill_state")
        )

    write_event(RAW_ORDERS, order_id="ORD0", created_at="2024-01-31 09:00:00")
    write_event(RAW_TRADES, trade_id="early", traded_at="2024-02-01 00:10:00")
    assert run_stream() == [("ORD0", 0, "unfilled")]
    assert collect_sorted_rows(
        warehouse.read(fills.PENDING_TRADES).select("trade_id")
    ) == [("early",)]

    write_event(RAW_ORDERS, quantity=10, created_at="2024-01-31 23:30:00")
    with stopped_at(Table, "merge"):
        run_stream()
    assert run_stream()[1] == ("ORD1", 1, "partial")
    assert warehouse.read(fills.PENDING_TRADES).isEmpty()

    write_event(RAW_TRADES, trade_id="just in time", traded_at="2024-02-01 00:30:00")
    write_event(RAW_TRADES, trade_id="too late", traded_at="2024-02-01 00:30:01")
    write_event(RAW_TRADES, trade_id="days late", traded_at="2024-02-09 12:00:00")
    assert run_stream()[1] == ("ORD1", 2, "filled")
    assert warehouse.read(fills.PENDING_TRADES).isEmpty()


def write_order_files(landing: InputFolder, *timestamps: str) -> None:
    for timestamp in timestamps:
        write_input_file(
            Path(landing.path),
            RAW_ORDERS,
            [{"account_id": "ACC1", "created_at": timestamp}],
        )


def test_late_order_merges_sessions_across_month_boundary(warehouse, landing):
    write_order_files(landing, "2024-01-31 23:20:00", "2024-02-01 00:20:00")
    sessions.maintain_sessions(warehouse, landing.stream(RAW_ORDERS))
    assert warehouse.read(sessions.SESSIONS).count() == 2

    write_order_files(landing, "2024-01-31 23:50:00")
    with stopped_at(Table, "_publish_merge"):
        sessions.maintain_sessions(warehouse, landing.stream(RAW_ORDERS))
    sessions.maintain_sessions(warehouse, landing.stream(RAW_ORDERS))
    merged_sessions = warehouse.read(sessions.SESSIONS)
    windows = merged_sessions.selectExpr(
        "string(session_start)", "string(session_end)", "total_orders"
    )
    assert collect_sorted_rows(windows) == [
        ("2024-01-31 23:20:00", "2024-02-01 00:20:00", 3)
    ]


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_missing_checkpoint_raises_without_double_counting(
    warehouse, landing, files_per_batch
):
    write_order_files(landing, "2024-01-31 10:00:00", "2024-01-31 10:01:00")
    sessions.maintain_sessions(warehouse, landing.stream(RAW_ORDERS, files_per_batch))
    shutil.rmtree(warehouse.checkpoint_path(sessions.SESSIONS.name))
    with pytest.raises(Exception, match="checkpoint of trading_sessions"):
        sessions.maintain_sessions(warehouse, landing.stream(RAW_ORDERS))
    assert warehouse.read(sessions.SESSIONS).first().total_orders == 2


def count_rows_per_live_file(warehouse) -> dict[Path, int]:
    paths = Path(warehouse.root, "live").glob("*/*=*/*.parquet")
    return {path: pq.read_metadata(path).num_rows for path in paths}


def write_orders_and_trades(landing: InputFolder, days, keys, time_of_day: str) -> None:
    """Write an order and matching trade per day and key, using the key as account ID and symbol."""
    events = [
        (f"{day} {key}", f"K{key}", f"2024-03-{day:02} {time_of_day}")
        for day in days
        for key in keys
    ]
    landing_dir = Path(landing.path)
    write_input_file(
        landing_dir,
        RAW_ORDERS,
        [
            (prefix + ts, key, key, "buy", 5, 1, "filled", ts)
            for prefix, key, ts in events
        ],
    )
    write_input_file(
        landing_dir,
        RAW_TRADES,
        [
            (prefix + ts, prefix + ts, key, key, "buy", 5, 1, 5, ts)
            for prefix, key, ts in events
        ],
    )


@pytest.mark.parametrize(
    "job, rows_written",
    [("accounts", 1), ("daily", 20), ("candles", 20), ("fills", 2), ("sessions", 20)],
)
def test_small_batch_writes_only_affected_keys_or_days(
    warehouse, landing, job, rows_written
):
    write_input_file(
        Path(landing.path),
        schemas.RAW_ACCOUNTS,
        [(f"K{key}", "name") for key in range(10)],
    )
    write_input_file(Path(landing.path), schemas.RAW_STOCKS, [])
    orders = landing.stream(RAW_ORDERS)
    trades = landing.stream(RAW_TRADES)
    run_stream = {
        "accounts": partial(
            marts.maintain_account_summary, warehouse, trades, landing.accounts
        ),
        "daily": partial(
            marts.maintain_daily_trading, warehouse, trades, landing.stocks
        ),
        "candles": partial(candles.maintain_candles, warehouse, trades),
        "fills": partial(fills.maintain_order_fills, warehouse, orders, trades),
        "sessions": partial(sessions.maintain_sessions, warehouse, orders),
    }[job]
    write_orders_and_trades(landing, range(1, 21), range(10), "10:00:00")
    run_stream()
    counts_before = count_rows_per_live_file(warehouse)
    write_orders_and_trades(landing, [2, 19], [3], "10:01:00")
    run_stream()
    counts_after = count_rows_per_live_file(warehouse)
    assert (
        sum(counts_after[path] for path in counts_after.keys() - counts_before.keys())
        == rows_written
    )


def test_compaction_keeps_only_latest_row_per_key(warehouse, landing, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
    for day, symbol in enumerate("ABA", 1):
        write_input_file(
            Path(landing.path), RAW_DAILY_PRICES, [(day, symbol, f"2024-03-0{day}")]
        )
    marts.maintain_stock_snapshot(
        warehouse, landing.stream(RAW_DAILY_PRICES, files_per_batch=1)
    )
    snapshot = warehouse.read(marts.LIVE_STOCK_SNAPSHOT).select("symbol", "total_days")
    assert collect_sorted_rows(snapshot) == [("A", 2), ("B", 1)]
    assert sum(count_rows_per_live_file(warehouse).values()) == 2
