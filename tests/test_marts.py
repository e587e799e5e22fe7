"""Tests for the marts and their data quality checks against hand-computed results."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from tapehouse.models import price_marts, trade_marts
from tapehouse.models.catalog import LAYERS, MODELS, Catalog, models_in
from tapehouse.models.staging import stg_daily_prices
from tapehouse.quality.report import quality_report
from tapehouse.sources.schemas import RAW_DAILY_PRICES, RAW_STOCKS, RAW_TRADES
from tapehouse.sources.warehouse import Warehouse
from tests import golden
from tests.builders import make_dataframe, write_input_file


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory) -> Catalog:
    input_dir = tmp_path_factory.mktemp("golden")
    for spec, rows in golden.TABLES:
        write_input_file(input_dir, spec, rows)
    golden_catalog = Catalog(Warehouse.scratch(spark, str(input_dir)), golden.AS_OF)
    for layer in LAYERS:
        golden_catalog.publish(models_in(layer))
    return golden_catalog


def format_rows(df: DataFrame) -> list[str]:
    return [" | ".join(map(str, row)) for row in df.collect()]


def test_account_summary(catalog):
    mart = catalog["mart_account_summary"].drop("user_name", "account_type", "balance")
    assert sorted(format_rows(mart)) == [
        "ACC1 | 2 | 100.10 | 2024-03-29 09:30:00 | 2024-03-29 23:59:59",
        "ACC2 | 1 | 100.00 | 2024-03-30 00:00:00 | 2024-03-30 00:00:00",
        "ACC3 | 0 | 0.00 | None | None",
    ]


def test_daily_trading_uses_unweighted_mean_and_sorts_by_date_descending(catalog):
    mart = catalog["mart_daily_trading"].drop("sector", "exchange")
    assert format_rows(trade_marts.order_daily_trading(mart)) == [
        "2024-03-30 | BBB | Beta Co | 1 | 5 | 100.00 | 20.00",
        "2024-03-29 | AAA | Alpha Co | 2 | 100 | 100.10 | 1.01",
    ]


def test_daily_trading_sorts_null_dates_and_amounts_first(spark, catalog):
    noon = "2024-03-29 12:00:00"
    trades = [
        ("small", 1, noon),
        ("undated", 1, None),
        ("large", 2, noon),
        ("blank", None, noon),
    ]
    rows = [
        dict(zip(("symbol", "total_amount", "traded_at"), trade)) for trade in trades
    ]
    mart = trade_marts.mart_daily_trading(
        make_dataframe(spark, RAW_TRADES, rows), catalog["dim_stocks"]
    )
    ordered_symbols = [
        row.symbol for row in trade_marts.order_daily_trading(mart).collect()
    ]
    assert ordered_symbols == ["undated", "blank", "large", "small"]


def test_avg_price_just_below_half_cent_rounds_down(spark, catalog):
    trades = make_dataframe(
        spark, RAW_TRADES, [{"price": "1.01"}] * 10_000 + [{"price": "1.00"}] * 10_001
    )
    mart = trade_marts.mart_daily_trading(trades, catalog["dim_stocks"])
    assert mart.first().avg_price == Decimal("1.00")


def test_stock_performance(catalog):
    mart = catalog["mart_stock_performance"].drop("company_name", "sector", "exchange")
    assert sorted(format_rows(mart)) == [
        "AAA | 2024-03-28 | 31.99 | -0.01 | -0.0313 | 24.833333333333332 | 33.00 | 9.00 | 600",
        "BBB | 2024-03-28 | 22.00 | 2.00 | 10.0000 | 22.0 | 21.00 | 19.00 | 400",
        "CCC | None | None | None | None | None | None | None | None",
        "DDD | 2024-04-01 | 45.00 | -5.00 | -10.0000 | 24.5 | 49.00 | 0.00 | 1100",
    ]


def test_sector_performance_sorts_null_volume_first(catalog):
    assert format_rows(
        price_marts.order_sectors(catalog["mart_sector_performance"])
    ) == [
        "Technology | NYSE | 1 | None | None | None | None | None | None | None",
        "Energy | NYSE | 1 | 24.50 | 49.00 | 0.00 | 1100 | 1100 | -10.0000 | None",
        "Technology | NASDAQ | 2 | 23.42 | 33.00 | 9.00 | 1000 | 900 | 5.0000 | 0.0443",
    ]


def test_sector_avg_of_repeating_decimals_rounds_up_at_exact_half_cent(spark):
    closes_by_symbol = dict.fromkeys("ABC", ("1.00", "1.00", "1.01")) | {"D": ("1.01",)}
    bars = [
        {"symbol": symbol, "price_date": f"2024-03-0{day}", "close_price": close}
        for symbol, closes in closes_by_symbol.items()
        for day, close in enumerate(closes, start=1)
    ]
    stocks = make_dataframe(
        spark, RAW_STOCKS, [(symbol,) for symbol in closes_by_symbol]
    )
    prices = stg_daily_prices(make_dataframe(spark, RAW_DAILY_PRICES, bars))
    mart = price_marts.mart_sector_performance(stocks, prices, golden.AS_OF)
    assert mart.first().sector_avg_price == Decimal("1.01")


def test_trailing_window_includes_start_date_and_has_no_upper_bound(catalog):
    recent_prices = price_marts.filter_trailing_window(
        catalog["fct_daily_prices"], golden.AS_OF
    )
    assert sorted(row.price_id for row in recent_prices.collect()) == [2, 3, 4, 5, 6]


def test_single_pass_aggregates_match_separate_aggregates(catalog):
    prices = catalog["fct_daily_prices"]
    stocks = catalog["dim_stocks"]
    snapshot = price_marts.stock_snapshot(prices)
    stock_level = price_marts.join_stock_level(stocks, prices, golden.AS_OF)
    for separate, single_pass in (
        (price_marts.get_latest_bars(prices), snapshot),
        (price_marts.price_stats(prices), snapshot),
        (
            price_marts.recent_stats(prices, golden.AS_OF),
            stock_level.filter("recent_volume > 0"),
        ),
    ):
        assert sorted(format_rows(separate)) == sorted(
            format_rows(single_pass.select(*separate.columns))
        )


def test_quality_report_lists_expected_failures(catalog):
    report = quality_report(catalog, MODELS)
    assert len(report.results) == 119
    assert {
        (check.model, check.column, check.name, count) for check, count in report.failed
    } == {
        ("stg_accounts", "balance", "positive_value", 1),
        ("stg_daily_prices", "open_price", "positive_value", 1),
        ("stg_daily_prices", "low_price", "positive_value", 1),
        ("dim_accounts", "balance", "positive_value", 1),
        ("fct_daily_prices", "open_price", "positive_value", 1),
        ("fct_daily_prices", "low_price", "positive_value", 1),
        ("mart_account_summary", "balance", "positive_value", 1),
        ("mart_sector_performance", "sector", "unique", 1),
        ("mart_sector_performance", "total_volume", "not_null", 1),
    }


def test_published_models_can_be_joined_in_sql(spark, catalog):
    catalog.expose(MODELS)
    turnover = spark.sql(
        "SELECT sector, sum(total_amount) FROM fct_trades JOIN dim_stocks USING (symbol) GROUP BY 1"
    )
    assert format_rows(turnover) == ["Technology | 200.10"]


def test_publishing_mart_raises_if_price_fact_is_unpublished(warehouse):
    with pytest.raises(LookupError, match="fct_daily_prices"):
        Catalog(warehouse, golden.AS_OF).publish(["mart_stock_performance"])
