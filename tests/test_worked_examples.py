"""Test named queries against hand-calculated results, with each input row in a separate file."""

import math
from datetime import date, timedelta
from itertools import count

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapehouse.named_queries import named_queries
from tapehouse.sources import schemas
from tests.builders import write_input_file
from tests.compare import assert_same_rows

INPUTS = (
    *schemas.RAW_TABLES.values(),
    *schemas.FEED_BY_TABLE.values(),
    schemas.PRICE_PAYLOADS,
    schemas.ARCHIVED_BARS,
)
BAR_IDS = count(1)
STOCKS = [("A", "Alpha", "Energy", "NYSE"), ("B", "Beta", "Energy", "NYSE")]


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that checks a query's schema and rows, casting expected values to the schema."""

    def assert_query_result(
        query_name: str, schema_ddl: str, expected_rows: list[tuple], **tables: list
    ) -> None:
        for spec in INPUTS:
            for file_rows in [[row] for row in tables.get(spec.name, [])] or [[]]:
                write_input_file(tmp_path, spec, file_rows)
        result_df = named_queries()[query_name](spark, str(tmp_path))
        schema = StructType.fromDDL(schema_ddl)
        assert result_df.schema.simpleString() == schema.simpleString()
        expected_columns = [
            pa.array([None if v is None else str(v) for v in values], pa.string()).cast(
                field.type
            )
            for values, field in zip(
                zip(*expected_rows), to_arrow_schema(schema), strict=True
            )
        ]
        assert_same_rows(
            result_df.collect(),
            zip(*(values.to_pylist() for values in expected_columns)),
        )

    return assert_query_result


def make_bar(symbol, day, close_price, open_price=100, volume=10, loaded=None):
    return (
        next(BAR_IDS),
        symbol,
        f"2024-{day}",
        open_price,
        200,
        1,
        close_price,
        volume,
        loaded,
    )


def make_archived_bar(symbol, fetched_at, day, close_price):
    return symbol, f"2024-{fetched_at}", f"2024-{day}", 100, 200, 1, close_price, 10


def make_trade(trade_id, side, quantity, traded_at, symbol="A", price=2, order=None):
    return (
        trade_id,
        order,
        "X",
        symbol,
        side,
        quantity,
        price,
        price and quantity * price,
        f"2024-{traded_at}",
    )


def order(order_id, quantity, status, ordered_at="03-01 10:00:00"):
    return order_id, "X", "A", "buy", quantity, 2, status, f"2024-{ordered_at}"


def test_value_at_risk_uses_second_largest_loss_of_21_days(expect):
    closes = [90, 96, *[101] * 18, 100]
    expect(
        "account_value_at_risk",
        "account_id string, holdings bigint, value_at_risk double, expected_shortfall double",
        [("X", 2, 51, 75.5)],
        raw_daily_prices=[
            *(
                make_bar("A", f"03-{day:02}", close)
                for day, close in enumerate(closes, 1)
            ),
            make_bar("B", "03-02", 110),
        ],
        raw_trades=[
            make_trade("1", "buy", 10, "03-01"),
            make_trade("2", "sell", 1, "03-01", "B"),
            make_trade("3", "buy", 5, "03-01", "unpriced"),
        ],
    )


def test_month_end_valuation_forward_fills_positions_and_prices(expect):
    expect(
        "month_end_account_value",
        "account_id string, valuation_date date, open_positions bigint, unpriced_positions bigint, "
        "long_value decimal(31,2), short_value decimal(31,2)",
        [
            ("X", "2024-01-30", 2, 1, 30, 0),
            ("X", "2024-02-28", 2, 0, 40, -14),
            ("X", "2024-03-01", 2, 0, 40, -14),
        ],
        raw_daily_prices=[
            make_bar("A", "01-30", 10),
            make_bar("B", "02-28", 7),
            make_bar("A", "03-01", 0),
        ],
        raw_trades=[
            make_trade("1", "buy", 3, "01-30 23:59:59"),
            make_trade("2", "sell", 2, "01-05", "B"),
            make_trade("3", "buy", 1, "01-31"),
        ],
    )


def test_max_drawdown_breaks_ties_by_earliest_date(expect):
    closes = enumerate([30, 30, 20, 0, 30, 60, 40], 1)
    expect(
        "max_drawdown",
        "symbol string, max_drawdown_pct decimal(20,4), peak_date date, trough_date date, "
        "recovery_date date",
        [
            ("A", "33.3333", "2024-03-01", "2024-03-03", "2024-03-05"),
            ("B", 0, None, None, None),
        ],
        raw_daily_prices=[
            *(make_bar("A", f"03-0{day}", close) for day, close in closes),
            make_bar("B", "03-01", 5),
        ],
    )


def test_fill_rates_count_each_order_once_and_keep_negative_wait_times(expect):
    expect(
        "order_fill_rates",
        "order_month date, sector string, account_type string, total_orders bigint, "
        "filled_orders bigint, partial_orders bigint, cancelled_orders bigint, "
        "ordered_quantity bigint, traded_quantity bigint, fill_rate double, "
        "median_wait_seconds double",
        [("2024-03-01", "Energy", None, 3, 1, 0, 1, 40, 14, 0.35, 4.25)],
        raw_stocks=STOCKS,
        raw_orders=[
            order("a", 10, "filled"),
            order("b", 10, "cancelled"),
            order("c", 20, "Partial"),
            order("d", 0, "partial"),
        ],
        raw_trades=[
            make_trade("1", "buy", 6, "03-01 10:00:10.5", order="a"),
            make_trade("2", "buy", 4, "03-01 11:00:00", order="a"),
            make_trade("3", "buy", 4, "03-01 09:59:58", order="b"),
            make_trade("4", "buy", -1, "03-01 10:00:00", order="c"),
        ],
    )


def test_round_trip_five_minute_window_is_inclusive_and_spans_midnight(expect):
    expect(
        "round_trip_trades",
        "buy_trade_id string, sell_trade_id string, account_id string, symbol string, "
        "quantity int, gap_micros bigint, price_difference decimal(12,2)",
        [
            ("buy", "edge", "X", "A", 5, 300_000_000, 1),
            ("buy", "before", "X", "A", 5, -1, None),
        ],
        raw_trades=[
            make_trade("buy", "buy", 5, "03-01 23:58:00"),
            make_trade("edge", "sell", 5, "03-02 00:03:00", price=3),
            make_trade("late", "sell", 5, "03-02 00:03:00.000001"),
            make_trade("before", "sell", 5, "03-01 23:57:59.999999", price=None),
            make_trade("other size", "sell", 6, "03-01 23:58:00"),
        ],
    )


def test_rolling_indicators_are_null_until_window_is_full(expect):
    price_dates = {n: date(2024, 1, 1) + timedelta(2 * n) for n in range(1, 52)}
    constant_price_rows = [
        (
            "A",
            price_dates[n],
            10,
            None if n == 1 else 0,
            *((10, None, 0) if n >= 20 else [None] * 3),
            None,
        )
        for n in range(1, 50)
    ]
    expect(
        "rolling_price_indicators",
        "symbol string, price_date date, close_price decimal(10,2), "
        "close_change_pct decimal(20,4), mean_20 double, mean_50 double, stddev_20 double, "
        "new_high_50 boolean",
        [
            *constant_price_rows,
            ("A", price_dates[50], 30, 200, 11, 10.4, math.sqrt(20), True),
            ("A", price_dates[51], 30, 0, 12, 10.8, math.sqrt(720 / 19), False),
        ],
        raw_daily_prices=[
            make_bar("A", f"{day:%m-%d}", 10 if n < 50 else 30)
            for n, day in price_dates.items()
        ],
    )


def test_first_bar_of_symbol_does_not_affect_sector_index(expect):
    expect(
        "sector_index",
        "sector string, price_date date, constituents bigint, daily_growth double, "
        "index_level double",
        [
            ("Energy", "2024-03-01", 0, 1, 100),
            ("Energy", "2024-03-02", 1, 2, 200),
            ("Energy", "2024-03-09", 2, 0.75, 150),
        ],
        raw_stocks=STOCKS,
        raw_daily_prices=[
            *(
                make_bar("A", day, close)
                for day, close in [("03-01", 5), ("03-02", 10), ("03-09", 5)]
            ),
            *(make_bar("B", day, 90) for day in ("03-02", "03-09")),
        ],
    )


def test_backfill_uses_30_day_lookback_without_lookahead(expect):
    expect(
        "sector_performance_backfill",
        "as_of date, sector string, exchange string, priced_stocks bigint, "
        "recent_30d_volume bigint, avg_daily_return_pct double, avg_volatility_pct double",
        [
            ("2024-03-01", "Energy", "NYSE", 1, 10, 2, None),
            ("2024-03-31", "Energy", "NYSE", 1, 20, 3, math.sqrt(2)),
            ("2024-04-01", "Energy", "NYSE", 2, 20, 4, None),
        ],
        raw_stocks=STOCKS,
        raw_daily_prices=[
            make_bar("A", "03-01", 102),
            make_bar("A", "03-31", 104),
            make_bar("B", "04-01", 5, 0),
        ],
    )


def test_triple_booked_trade_is_overstated_by_twice_its_amount(expect):
    expect(
        "double_booked_trades",
        "order_id string, account_id string, symbol string, trade_type string, quantity int, "
        "price decimal(10,2), total_amount decimal(15,2), traded_at timestamp_ntz, "
        "bookings bigint, first_trade_id string, last_trade_id string, "
        "overstated_amount decimal(25,2)",
        [("a", "X", "A", "buy", 5, 2, 10, "2024-03-01", 3, "1", "3", 20)],
        raw_trades=[
            *(make_trade(trade_id, "buy", 5, "03-01", order="a") for trade_id in "123"),
            *(make_trade(trade_id, "buy", 5, "03-01") for trade_id in "45"),
            make_trade("6", "buy", 6, "03-01", order="a"),
        ],
    )


def test_feed_change_detection_compares_values_after_casting(expect):
    expect(
        "ignored_feed_changes",
        "table_name string, line_no bigint, record_key string, changed_columns string",
        [("raw_accounts", 2, "X", "email,balance")],
        raw_accounts=[("X", "name", "mail", None, "1.01", "2024-03-01")],
        account_feed=[
            (1, "X", "name", "mail", None, " 1.005 "),
            (2, "X", "name", None, None, "2"),
            (3, "X", "other", "mail", None, "unreadable"),
            (4, "new", "name"),
        ],
    )


def test_bar_is_late_if_dated_on_or_before_prior_load_watermark(expect):
    expect(
        "price_load_delays",
        "load_date date, bars_loaded bigint, late_bars bigint, late_symbols bigint, "
        "longest_delay_days int",
        [("2024-03-05", 1, 0, 0, 0), ("2024-03-06", 3, 2, 1, 5)],
        raw_daily_prices=[
            make_bar("A", "03-05", 1, loaded="2024-03-05 20:00:00"),
            *(
                make_bar("B", day, 1, loaded="2024-03-06")
                for day in ("03-01", "03-05", "03-06")
            ),
        ],
    )


def test_order_trade_reconciliation_reports_each_issue_type(expect):
    expect(
        "order_trade_reconciliation",
        "order_id string, issue string, trade_count bigint, traded_quantity bigint",
        [
            ("a", "no_trades", 0, 0),
            *(
                ("b", issue, 1, 6)
                for issue in ("cancelled_but_traded", "overfilled", "traded_early")
            ),
            *(
                ("c", issue, 1, 4)
                for issue in ("underfilled", "details_differ", "wrong_amount")
            ),
        ],
        raw_orders=[
            order("a", 5, "partial"),
            order("b", 5, "cancelled"),
            order("c", 5, "filled"),
            order("d", None, "filled"),
        ],
        raw_trades=[
            make_trade("1", "buy", 6, "03-01 09:00:00", order="b"),
            ("2", "c", "X", "A", "sell", 4, 2, 9),
            ("3", "d", None, None, None, 1),
        ],
    )
