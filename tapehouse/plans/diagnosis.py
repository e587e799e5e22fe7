"""Diagnostic reports on rows that fail the quality gate and on the state of the archive.

Each report is written in full under ``reports/``. No other data is modified.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.conditions import any_of
from tapehouse.ingest.archive import archived_bars_of, missing_fetches
from tapehouse.models.catalog import MODELS, Catalog, models_in
from tapehouse.operators.keyed import union_all
from tapehouse.operators.prefilter import filter_candidates, flag_candidates
from tapehouse.quality.checks import KeyCheck, ValueCountCheck
from tapehouse.quality.price_history import find_restatements
from tapehouse.quality.reconciliation import reconcile_archive
from tapehouse.quality.report import QualityReport
from tapehouse.session import run_concurrently
from tapehouse.sources.inputs import RawTables
from tapehouse.sources.schemas import BAR_KEY, RAW_DAILY_PRICES, RAW_TABLES
from tapehouse.sources.scratch import materialize
from tapehouse.sources.table import Table
from tapehouse.sources.warehouse import Warehouse

_ISSUE_COUNTS = {
    "unloaded_bars": "missing_in_warehouse",
    "unarchived_bars": "missing_in_archive",
    "differing_bars": "different",
}


def find_rows_with_violations(
    catalog: Catalog,
    model: str,
    report: QualityReport,
    wanted: Iterable[DataFrame] = (),
) -> DataFrame:
    """Return a model's candidate rows, each with a ``faults`` array of its check violations.

    Candidates include every invalid row and every row with a key in a ``wanted`` table.
    Each violation is a ``(column_name, check_name, bad_value)`` struct. Only checks that failed in
    ``report`` are evaluated, and only candidate rows are shuffled.
    """

    def build_violation(check: ValueCountCheck) -> Column:
        labels = F.lit(check.column).alias("column_name"), F.lit(check.name).alias(
            "check_name"
        )
        return F.struct(*labels, check.shown_value().alias("bad_value"))

    failed_checks = {
        f"fails_{i}": check
        for i, (check, _) in enumerate(report.of_model(model).failed)
    }
    tasks = {
        flag: partial(materialize, check.offending_keys(catalog))
        for flag, check in failed_checks.items()
        if isinstance(check, KeyCheck)
    }
    failing_keys = dict(
        zip(tasks, run_concurrently(catalog.warehouse.spark, tasks.values()))
    )

    df = catalog[model]
    filter_flags = [flag for flag in failed_checks if flag not in failing_keys]
    for flag in filter_flags:
        df = failed_checks[flag].mark(df, catalog, flag)
    for i, lookup in enumerate([*failing_keys.values(), *wanted]):
        df = flag_candidates(df, lookup, f"suspect_{i}")
        filter_flags.append(f"suspect_{i}")
    df = df.filter(any_of([F.lit(False), *map(F.col, filter_flags)]))
    for flag, lookup in failing_keys.items():
        df = failed_checks[flag].mark(df, catalog, flag, lookup)

    violation_exprs = (
        F.when(F.col(flag), build_violation(check))
        for flag, check in failed_checks.items()
    )
    array_type = (
        "array<struct<column_name: string, check_name: string, bad_value: string>>"
    )
    violations = F.array_compact(F.array(*violation_exprs).cast(array_type))
    return df.select(*catalog[model].columns, violations.alias("faults"))


def store_failing_rows(
    warehouse: Warehouse,
    staging_report: QualityReport,
    snapshot: RawTables | None = None,
) -> Table:
    """Write one report row per raw row and failed staging check. Bars use the symbol as row key.

    Given an earlier ``snapshot`` of the raw tables, ``newly_loaded`` flags the rows added since.
    """
    catalog = Catalog(warehouse)

    def find_violations(model: str) -> DataFrame:
        spec = RAW_TABLES[MODELS[model].inputs[0]]
        key = catalog[model].columns[0]
        df = find_rows_with_violations(catalog, model, staging_report).filter(
            F.size("faults") > 0
        )
        extra_columns = []
        is_bar = spec is RAW_DAILY_PRICES
        if snapshot:
            df = materialize(df.select(key, *(BAR_KEY if is_bar else ()), "faults"))
            old_keys = snapshot.read(spec).select(F.col(spec.key[0]).alias("old_key"))
            old_keys = filter_candidates(
                old_keys, df.select(F.col(key).alias("old_key"))
            ).distinct()
            df = df.join(old_keys, F.equal_null(key, "old_key"), "left")
            extra_columns = [F.isnull("old_key").alias("newly_loaded")]
        return df.withColumn("fault", F.explode("faults")).select(
            F.lit(model).alias("model"),
            "fault.column_name",
            "fault.check_name",
            F.col("symbol" if is_bar else key).alias("row_key"),
            (F.col("price_date") if is_bar else F.lit(None).cast("date")).alias(
                "price_date"
            ),
            "fault.bad_value",
            *extra_columns,
        )

    tasks = [partial(find_violations, model) for model in models_in("staging")]
    violation_dfs = run_concurrently(warehouse.spark, tasks)
    return warehouse.store_report("offending_rows", union_all(violation_dfs))


def audit_archive(warehouse: Warehouse) -> DataFrame:
    """Write ``fetch_plan``, ``restatements`` and ``archive_issues``, and return totals by stock."""
    archived = archived_bars_of(warehouse)
    stocks = warehouse.stocks
    prices = warehouse.prices
    reports = {
        "fetch_plan": missing_fetches(stocks, prices, archived),
        "restatements": find_restatements(archived),
        "archive_issues": reconcile_archive(archived, prices),
    }
    writes = [partial(warehouse.store_report, name, df) for name, df in reports.items()]
    plan, restated, issues = (
        table.read() for table in run_concurrently(warehouse.spark, writes)
    )

    issue_counts = (
        F.count_if(F.col("issue") == kind).alias(name)
        for name, kind in _ISSUE_COUNTS.items()
    )
    summary = stocks.select("symbol")
    for stock_metrics in (
        archived.groupBy("symbol").agg(F.max("fetch_date").alias("last_fetch_date")),
        plan.select("symbol", "missing_days", "first_missing_date"),
        restated.groupBy("symbol").agg(
            F.count_distinct("price_date").alias("restated_bars")
        ),
        issues.groupBy("symbol").agg(*issue_counts),
    ):
        summary = summary.join(stock_metrics, "symbol", "left")
    return summary.fillna(0)
