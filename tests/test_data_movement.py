"""Operations that need only a few rows avoid shuffling the full table. All data is synthetic."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F
from tapehouse.models.catalog import Catalog
from tapehouse.operators import prefilter
from tapehouse.operators.keyed import select_rows_to_insert
from tapehouse.plans.diagnosis import store_failing_rows, find_rows_with_violations
from tapehouse.quality.checks import Positive, Relationship, Unique
from tapehouse.quality.report import run_checks
from tapehouse.sources import schemas
from tapehouse.sources.inputs import InputFolder
from tests.builders import write_input_file, store
from tests.compare import collect_sorted_rows
from tests.work import work_done


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(("words", "most_candidates"), [(2**20, 300), (1, 5001)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_candidates
):
    monkeypatch.setattr(prefilter, "MAX_WORDS", words)
    df = spark.range(5001).select(F.nullif("id", F.lit(5000)).alias("id"))
    lookup_df = df.union(df).filter("id % 25 = 0 OR id IS NULL")
    candidate_ids, excluded_ids = (
        [row.id for row in split_df.collect()]
        for split_df in prefilter.split_candidates(df, lookup_df)
    )
    assert {None, *range(0, 5000, 25)} <= set(candidate_ids) and len(
        candidate_ids
    ) <= most_candidates
    assert (
        len(candidate_ids + excluded_ids)
        == len({*candidate_ids, *excluded_ids})
        == 5001
    )
    flagged_rows = prefilter.flag_candidates(df, lookup_df, "near").collect()
    assert len(flagged_rows) == 5001 and {
        row.id for row in flagged_rows if row.near
    } == set(candidate_ids)


def test_parent_keys_are_aggregated_once_for_two_checks(spark):
    relations = {
        "parents": spark.range(1000).union(spark.range(3)),
        "children": spark.range(998, 1002).union(spark.range(998, 1002)),
    }
    with work_done(spark) as metrics:
        checks = [Unique("parents", "id"), Relationship("children", "id", "parents")]
        report = run_checks(relations, checks)
    assert [failures for _, failures in report.results] == [3, 4]
    assert metrics["shuffled_rows"] < 1100


def test_copy_and_delete_avoid_shuffling_unaffected_rows(spark, warehouse, tmp_path):
    bars = [(n, "AAA", f"2024-0{n % 3 + 1}-01") for n in range(3000)]
    for spec in schemas.RAW_TABLES.values():
        write_input_file(
            tmp_path / "inputs", spec, bars if spec is schemas.RAW_DAILY_PRICES else []
        )
    with work_done(spark) as metrics:
        warehouse.copy_from(str(tmp_path / "inputs"))
        warehouse.table(schemas.RAW_DAILY_PRICES).remove(spark.range(0, 3000, 100))
    remaining_ids = sorted(row.id for row in warehouse.prices.collect())
    assert remaining_ids == [n for n in range(3000) if n % 100]
    assert metrics["shuffled_rows"] < len(bars) / 4


def test_finding_violations_shuffles_only_candidate_rows(spark, warehouse):
    store(warehouse, schemas.RAW_STOCKS, [("AAA",)])
    orders = [
        (f"ORD{n}", None, {7: "GONE", 8: None}.get(n, "AAA")) for n in range(3000)
    ]
    store(warehouse, schemas.RAW_ORDERS, orders)
    catalog = Catalog(warehouse)
    report = run_checks(catalog, [Relationship("stg_orders", "symbol", "stg_stocks")])
    with work_done(spark) as metrics:
        candidate_rows = find_rows_with_violations(
            catalog, "stg_orders", report
        ).collect()
    violations = [
        (row.order_id, *violation) for row in candidate_rows for violation in row.faults
    ]
    assert violations == [("ORD7", "symbol", "relationships", "GONE")]
    assert metrics["shuffled_rows"] < len(orders) / 4


def test_flags_newly_loaded_failing_rows_without_shuffling_all_keys(
    spark, warehouse, tmp_path
):
    orders = [{"order_id": f"ORD{n}", "quantity": n} for n in range(3000)]
    for spec in schemas.RAW_TABLES.values():
        write_input_file(
            tmp_path / "inputs", spec, orders if spec is schemas.RAW_ORDERS else []
        )
    baseline = InputFolder(spark, str(tmp_path / "inputs"))
    warehouse.adopt(baseline.path)
    store(warehouse, schemas.RAW_ORDERS, [{"order_id": "NEW", "quantity": -1}])
    report = run_checks(Catalog(warehouse), [Positive("stg_orders", "quantity")])
    with work_done(spark) as metrics:
        failing_df = store_failing_rows(warehouse, report, baseline).read()
    assert collect_sorted_rows(failing_df.select("row_key", "newly_loaded")) == [
        ("NEW", True),
        ("ORD0", False),
    ]
    assert metrics["shuffled_rows"] < len(orders) / 4


def test_batch_too_large_to_broadcast_shuffles_few_existing_keys(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    with work_done(spark) as metrics:
        new_rows = select_rows_to_insert(
            spark.range(20_000), spark.range(19_900, 20_100), ["id"]
        ).collect()
    assert sorted(row.id for row in new_rows) == list(range(20_000, 20_100))
    assert metrics["shuffled_rows"] < 2000
