"""Brute-force checks for analytics whose Spark implementation looks unlike the definition."""

import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from tapehouse.analytics import correlation, cost_basis, factors, queries
from tapehouse.sources.inputs import InputFolder
from tapehouse.sources.schemas import RAW_DAILY_PRICES, RAW_TRADES
from tapehouse.sql_text import load_sql
from tests.builders import make_dataframe
from tests.compare import assert_matches_sql


@pytest.fixture
def histories() -> dict[str, list[tuple[int, int]]]:
    """Return each account's (signed quantity, price) pairs in trade order."""
    rng = random.Random(3)

    def generate_history(length: int) -> list[tuple[int, int]]:
        return [
            (rng.choice([-9, -4, -1, 1, 4, 9]), rng.randint(1, 99))
            for _ in range(length)
        ]

    return {
        "hot": generate_history(300),
        "only buys": [(5, 10), (5, 20)],
        "only sells": [(-5, 10)],
        "short first": [(-5, 10), (8, 7)],
        "sold out": [(3, 10), (-3, 12)],
        **{f"small {n}": generate_history(n) for n in range(1, 15)},
    }


def make_trades_df(spark, histories):
    """Build trades with identical timestamps, so only the trade ID determines their order."""
    rows = [
        (
            f"{n:04}",
            None,
            account_id,
            "AAA",
            "buy" if shares > 0 else "sell",
            abs(shares),
            price,
        )
        for account_id, history in histories.items()
        for n, (shares, price) in enumerate(history)
    ]
    random.Random(4).shuffle(rows)
    return make_dataframe(
        spark, RAW_TRADES, [(*row, None, "2024-01-02 10:00:00") for row in rows]
    )


@pytest.mark.usefixtures("small_tasks")
def test_fifo_profit_matches_per_share_calculation(spark, histories):
    rows = cost_basis.compute_fifo_profit(make_trades_df(spark, histories)).collect()
    assert len(rows) == len(histories)
    for row in rows:
        history = histories[row.account_id]
        buy_prices = [price for shares, price in history for _ in range(shares)]
        sell_prices = [price for shares, price in history for _ in range(-shares)]
        matched_quantity = min(len(buy_prices), len(sell_prices))
        assert row.matched_quantity == matched_quantity
        assert row.realized_profit == sum(sell_prices[:matched_quantity]) - sum(
            buy_prices[:matched_quantity]
        )
        assert row.open_quantity == len(buy_prices) - len(sell_prices)
        assert row.open_cost == sum(buy_prices[matched_quantity:]) - sum(
            sell_prices[matched_quantity:]
        )


@pytest.mark.usefixtures("small_tasks")
def test_average_cost_matches_exact_ledger(spark, histories):
    histories["a sliver sold"] = [(2**31 - 1, 5000), (-1, 5001), (3, 10), (-2, 4000)]
    histories["a sliver left"] = [(2**31 - 1, 50), (2 - 2**31, 50), (1, 10)]
    rows = cost_basis.average_cost(make_trades_df(spark, histories)).collect()
    assert len(rows) == len(histories)
    for row in rows:
        shares_held = 0
        avg_cost = Fraction(0)
        profit = Fraction(0)
        uncovered = 0
        for shares, price in histories[row.account_id]:
            if shares > 0:
                avg_cost = (avg_cost * shares_held + shares * price) / (
                    shares_held + shares
                )
                shares_held += shares
            else:
                shares_sold = min(-shares, shares_held)
                profit += shares_sold * (price - avg_cost)
                shares_held = shares_held - shares_sold
                uncovered = uncovered - shares - shares_sold
        assert (row.shares_held, row.uncovered_quantity) == (shares_held, uncovered)
        assert row.realized_profit == pytest.approx(float(profit), abs=1e-4)
        assert row.average_cost == (
            pytest.approx(float(avg_cost), rel=1e-12) if shares_held else None
        )


def test_correlations_are_independent_of_block_size(spark, sample_market):
    inputs = InputFolder(spark, sample_market)
    config = correlation.CorrelationConfig(block_size=3)
    pairs_df = correlation.find_correlated_pairs(inputs.prices, inputs.stocks, config)
    assert not pairs_df.isEmpty()
    assert_matches_sql(pairs_df, sample_market, load_sql("correlated_stock_pairs"))
    groups_df = correlation.assign_peer_groups(inputs.prices, inputs.stocks, config)
    assert_matches_sql(groups_df, sample_market, load_sql("comoving_stock_groups"))


def make_bars_df(spark, closes: dict[str, list[float]]):
    rows = [
        (None, symbol, f"2024-01-{day:02}", 100, None, None, close)
        for symbol, series in closes.items()
        for day, close in enumerate(series, start=1)
    ]
    return make_dataframe(spark, RAW_DAILY_PRICES, rows)


def test_beta_handles_constant_stock_and_market_returns(spark):
    closes = {"UP": [100.1, 100.7, 100.3], "STEADY": [100.1] * 3}
    constant_return_df = factors.compute_market_betas(
        make_bars_df(spark, closes), 3
    ).filter("symbol = 'STEADY'")
    assert tuple(constant_return_df.first()) == ("STEADY", 3, 0.0, 0.1, None)

    closes["DOWN"] = [99.9, 99.3, 99.7]
    betas = factors.compute_market_betas(make_bars_df(spark, closes), 3).collect()
    assert {tuple(row)[1:] for row in betas} == {(3, None, None, None)}


def test_constant_returns_have_null_fit_regardless_of_partitioning(spark):
    close_expr = "IF(id % 101 = 0, 90 + id * 7 % 23, 100 + id % 101 / 100)"
    prices_df = spark.range(0, 101 * 180, 1, 7).selectExpr(
        "string(id % 101) AS symbol",
        "date_add('2024-01-01', int(id div 101)) AS price_date",
        "CAST(100 AS decimal(10,2)) AS open_price",
        f"CAST({close_expr} AS decimal(10,2)) AS close_price",
    )
    constant_return_rows = (
        factors.compute_market_betas(prices_df).filter("symbol <> '0'").collect()
    )
    assert set(map(tuple, constant_return_rows)) == {
        (str(n), 180, 0.0, n / 100, None) for n in range(1, 101)
    }


def test_average_cost_preserves_cent_precision_with_large_turnover(spark):
    rng, history = random.Random(5), []
    for _ in range(200):
        shares = 2**31 - rng.randint(1, 999)
        history += [
            (side * shares, Decimal(rng.randint(40_000, 50_000)) / 100)
            for side in (1, -1)
        ]
    (holding,) = cost_basis.average_cost(
        make_trades_df(spark, {"busy": history})
    ).collect()
    assert holding.realized_profit == float(
        -sum(shares * price for shares, price in history)
    )


def test_first_principal_component_excludes_zero_variance_stocks(spark):
    closes = {"STEADY": [101, 101], "MOVES": [101, 103]}
    (row,) = factors.compute_first_principal_component(
        make_bars_df(spark, closes)
    ).collect()
    assert tuple(row) == ("MOVES", pytest.approx(1), pytest.approx(1))
    assert factors.compute_first_principal_component(
        make_bars_df(spark, {"STEADY": [101, 101]})
    ).isEmpty()
