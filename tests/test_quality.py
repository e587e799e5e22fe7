"""Tests for violation detection by each check type and for freshness threshold boundaries."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tapehouse.models.catalog import LAYERS, models_in
from tapehouse.quality import checks
from tapehouse.quality.freshness import check_freshness
from tapehouse.quality.queries import check_relationships
from tapehouse.quality.report import run_checks
from tapehouse.quality.suites import DECLARED_CHECKS, get_declared_checks
from tapehouse.sources.schemas import RAW_DAILY_PRICES, RAW_ORDERS, RAW_STOCKS
from tests import golden
from tests.builders import make_dataframe


class RoundLotCheck(checks.RowCheck):
    name = "whole_lot"

    def fails(self):
        return F.col(self.column) % 100 != 0


class CaseInsensitiveUniqueCheck(checks.Check):
    name = "unique_ignoring_case"

    def offenders(self, relations):
        lowercased = relations[self.model].withColumn(self.column, F.lower(self.column))
        return checks.check_unique(lowercased, [self.column])


def test_declared_check_counts_by_layer_and_type():
    assert [len(get_declared_checks(models_in(layer))) for layer in LAYERS] == [
        60,
        39,
        20,
    ]
    assert Counter(check.name for check in DECLARED_CHECKS) == {
        "unique": 13,
        "not_null": 64,
        "positive_value": 23,
        "accepted_values": 8,
        "relationships": 11,
    }


def test_report_counts_violations_per_check(spark):
    orders = [
        ("ORD1", None, "AAA", "buy", 100),
        ("ORD1", None, "aaa", "BUY", 0),
        ("ORD1", None, "aaa", "BUY", -5),
        ("ORD2", None, "", "", 1),
        (None,),
        (None,),
    ]
    relations = {
        "orders": make_dataframe(spark, RAW_ORDERS, orders),
        "stocks": make_dataframe(
            spark, RAW_STOCKS, [("AAA",), ("AAA",), ("BBB",), ("BBB",), (None,)]
        ),
        "bars": make_dataframe(spark, RAW_DAILY_PRICES, golden.BARS),
    }
    expected = {
        checks.Unique("orders", "order_id"): 1,
        checks.Unique("stocks", "symbol"): 2,
        checks.Unique("bars", "id"): 0,
        checks.NotNull("orders", "symbol"): 2,
        checks.Positive("orders", "quantity"): 2,
        checks.AcceptedValues("orders", "order_type", ("buy", "sell")): 2,
        checks.Relationship("orders", "symbol", "stocks"): 3,
        checks.Relationship("bars", "symbol", "stocks"): 2,
        checks.ConsistentBar("bars", "id"): 1,
        checks.ConsistentBar("bars", "id", strict=True): 2,
        RoundLotCheck("orders", "quantity"): 2,
        CaseInsensitiveUniqueCheck("orders", "symbol"): 1,
    }
    report = run_checks(relations, list(expected))
    assert dict(report.results) == expected
    assert {check: check.offenders(relations).count() for check in expected} == expected
    assert not report.passed


def test_checks_pass_on_empty_tables(spark):
    relations = {"stg_stocks": make_dataframe(spark, RAW_STOCKS, [])}
    report = run_checks(relations, get_declared_checks(["stg_stocks"]))
    assert report.passed and len(report.results) == 7


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (timedelta(hours=-1), "pass"),
        (timedelta(hours=24), "pass"),
        (timedelta(hours=24, microseconds=1), "warn"),
        (timedelta(hours=48), "warn"),
        (timedelta(hours=48, microseconds=1), "error"),
    ],
)
def test_freshness(spark, age, status):
    loaded_at = datetime(2024, 3, 9, 12)
    stocks = make_dataframe(
        spark, RAW_STOCKS, [{"created_at": loaded_at}, {"created_at": None}]
    )
    result = check_freshness(stocks, "created_at", now=loaded_at + age).first()
    assert tuple(result) == (loaded_at, age.total_seconds(), status)


def test_empty_table_is_stale(spark):
    result = check_freshness(
        make_dataframe(spark, RAW_STOCKS, []), "created_at", datetime(2024, 1, 1)
    )
    assert tuple(result.first()) == (None, None, "error")
