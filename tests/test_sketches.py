"""Tests that sketch estimates stay within their documented error bounds."""

import pytest

from tapehouse.analytics import queries, sketches
from tapehouse.sources.schemas import RAW_STOCKS
from tests.builders import make_dataframe


@pytest.fixture(params=["sample_market", "odd_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_account_estimates_are_within_tolerance_at_high_cardinality(spark):
    trades = spark.range(300_000).selectExpr(
        "id AS trade_id",
        "'AAA' AS symbol",
        "string(id % 200000) AS account_id",
        "TIMESTAMP_NTZ '2024-01-01 10:00:00' + make_dt_interval(int(id / 100000)) AS traded_at",
    )
    estimates = sorted(
        sketches.estimate_active_accounts(
            trades, make_dataframe(spark, RAW_STOCKS, [])
        ).collect()
    )
    assert [row.daily_accounts for row in estimates] == pytest.approx(
        [1e5, 1e5, 1e5], rel=0.03
    )
    assert [row.accounts_to_date for row in estimates] == pytest.approx(
        [1e5, 2e5, 2e5], rel=0.03
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    account_expr = "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 201 = 1 THEN 'under half' END"
    orders = spark.range(200_000).selectExpr(
        f"nvl({account_expr}, string(id)) AS account_id",
        "TIMESTAMP_NTZ '2024-01-01' AS created_at",
    )
    (heavy_hitter,) = sketches.find_heavy_hitter_accounts(orders).collect()
    assert heavy_hitter.account_id == "one percent"
    assert heavy_hitter.estimated_orders == pytest.approx(2_000, abs=400)
