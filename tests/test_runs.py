"""End-to-end pipeline tests for quality gates and recovery after a restart."""

from pathlib import Path

import pytest
from tapehouse.models.catalog import MODELS, Catalog
from tapehouse.models.core import PRICE_FACT
from tapehouse.plans import refresh
from tapehouse.plans.build import build_and_test
from tapehouse.plans.repair import read_quarantined_rows, repair_warehouse
from tapehouse.sources import schemas
from tapehouse.sources.table import Table
from tapehouse.sources.warehouse import Warehouse
from tests import golden
from tests.builders import LOADED_AT, make_dataframe, write_input_file, store
from tests.compare import collect_sorted_rows
from tests.faults import stopped_at


@pytest.fixture(autouse=True)
def clean_market(warehouse, tmp_path):
    for spec, rows in golden.CLEAN_TABLES:
        write_input_file(tmp_path / "inputs", spec, rows)
    warehouse.adopt(str(tmp_path / "inputs"))


def run_daily(warehouse, *responses: tuple[str, str]) -> refresh.RunResult:
    rows = [
        (n, symbol, "2024-03-29", body) for n, (symbol, body) in enumerate(responses)
    ]
    payloads = make_dataframe(warehouse.spark, schemas.PRICE_PAYLOADS, rows)
    return refresh.run_daily(warehouse, payloads, golden.AS_OF, LOADED_AT)


def list_published_files(warehouse) -> set[Path]:
    return {
        path
        for layer in ("core", "mart")
        for path in Path(warehouse.root, layer).rglob("*")
    }


def list_materialized_models(warehouse) -> set[str]:
    return {
        name
        for name, model in MODELS.items()
        if model.table and warehouse.has(model.table)
    }


def test_invalid_raw_data_leaves_published_tables_unchanged(spark, warehouse):
    first_run = refresh.refresh_warehouse(warehouse, golden.AS_OF)
    assert first_run.status == "passed" and len(first_run.checks.results) == 80
    assert all(row.refreshed for row in first_run.to_frame(spark).collect())
    files_before = list_published_files(warehouse)

    store(
        warehouse, schemas.RAW_DAILY_PRICES, [(9, "AAA", "2024-03-29", 0, 1, 1, 1, 1)]
    )
    second_run = refresh.refresh_warehouse(warehouse, golden.AS_OF)
    assert (second_run.status, second_run.refreshed_layers) == ("blocked", ("staging",))
    assert list_published_files(warehouse) == files_before


def test_failed_mart_check_fails_run_but_leaves_marts_published(warehouse):
    store(warehouse, schemas.RAW_STOCKS, golden.STOCKS[2:3])
    result = refresh.refresh_warehouse(warehouse, golden.AS_OF)
    assert result.status == "failed"
    assert {check.model for check, _ in result.checks.failed} == {
        "mart_sector_performance"
    }
    assert len(list_materialized_models(warehouse)) == 5


def test_build_on_valid_data_passes_all_checks(warehouse):
    result = build_and_test(warehouse, golden.AS_OF)
    assert result.passed
    assert sum(len(report.results) for report in result.built.values()) == 119


def test_model_failure_skips_only_downstream_models(warehouse):
    store(warehouse, schemas.RAW_ACCOUNTS, golden.ACCOUNTS[2:])
    result = build_and_test(warehouse, golden.AS_OF)
    outcomes = {model: tuple(rest) for model, *rest in result.to_frame().collect()}
    skipped = {
        model
        for model, outcome in outcomes.items()
        if outcome == ("skipped", None, None)
    }
    assert not result.passed
    assert outcomes["stg_accounts"] == ("failed", 3, 1)
    assert outcomes["stg_trades"] == ("passed", 3, 0)
    assert skipped == {
        "dim_accounts",
        "fct_orders",
        "fct_trades",
        "mart_account_summary",
        "mart_daily_trading",
    }
    assert list_materialized_models(warehouse) == {
        "fct_daily_prices",
        "mart_stock_performance",
        "mart_sector_performance",
    }


def test_invalid_ohlc_bar_blocks_refresh_when_bar_checks_are_enabled(warehouse):
    store(
        warehouse, schemas.RAW_DAILY_PRICES, [(9, "AAA", "2024-03-29", 5, 1, 1, 1, 1)]
    )
    result = refresh.refresh_warehouse(warehouse, golden.AS_OF, bar_checks=True)
    assert [check.name for check, _ in result.checks.failed] == ["ohlc_valid"]
    assert result.status == "blocked" and not list_materialized_models(warehouse)


def test_retried_repair_quarantines_invalid_rows_and_dependents_once(spark, tmp_path):
    write_input_file(
        tmp_path / "inputs", schemas.RAW_STOCKS, [("DDD", "Delta Co", "energy", None)]
    )
    write_input_file(tmp_path / "inputs", schemas.RAW_ACCOUNTS, golden.ACCOUNTS[2:])
    write_input_file(tmp_path / "inputs", schemas.RAW_ORDERS, golden.ORDERS[3:])
    write_input_file(
        tmp_path / "inputs",
        schemas.RAW_TRADES,
        [("TRD4", "ORD4", *golden.TRADES[0][2:])],
    )
    write_input_file(tmp_path / "inputs", schemas.RAW_DAILY_PRICES, golden.BARS[4:])
    warehouse = Warehouse(spark, str(tmp_path / "copy"))
    warehouse.copy_from(str(tmp_path / "inputs"))
    Catalog(warehouse).publish([PRICE_FACT.name])

    with stopped_at(Table, "_publish_merge", after=True):
        repair_warehouse(warehouse, golden.AS_OF)
    assert repair_warehouse(warehouse, golden.AS_OF).status == "passed"
    assert collect_sorted_rows(read_quarantined_rows(warehouse)) == [
        ("raw_accounts", "ACC3", "failed_check", "balance"),
        ("raw_daily_prices", "5", "failed_check", "low_price,open_price"),
        ("raw_daily_prices", "6", "parent_moved", "symbol"),
        ("raw_orders", "ORD4", "parent_moved", "account_id,symbol"),
        ("raw_stocks", "DDD", "failed_check", "exchange,sector"),
        ("raw_trades", "TRD4", "parent_moved", "order_id"),
    ]
    for spec, rows in golden.CLEAN_TABLES:
        assert collect_sorted_rows(warehouse.read(spec)) == collect_sorted_rows(
            make_dataframe(spark, spec, rows)
        )
    assert warehouse.read(PRICE_FACT).count() == 4
