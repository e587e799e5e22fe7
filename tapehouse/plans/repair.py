"""Unblock a warehouse by quarantining the raw rows that fail its quality gate.

All rows are written to quarantine before any are deleted, and child rows are deleted before their
parents. Rerunning an interrupted repair therefore finds the same violations in the remaining rows
without creating duplicate quarantine records.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.conditions import concat_matching_names
from tapehouse.models.catalog import MODELS, Catalog, models_in
from tapehouse.models.core import PRICE_FACT
from tapehouse.operators.keyed import union_all
from tapehouse.operators.skew import skew_join
from tapehouse.plans.diagnosis import find_rows_with_violations
from tapehouse.plans.refresh import RunResult, refresh_warehouse
from tapehouse.quality.report import quality_report
from tapehouse.session import run_concurrently
from tapehouse.sources.schemas import RAW_DAILY_PRICES, RAW_TABLES
from tapehouse.sources.scratch import materialize
from tapehouse.sources.spec import RawTableSpec, TableSpec
from tapehouse.sources.warehouse import Warehouse


def quarantine_spec_for(source: RawTableSpec) -> TableSpec:
    """Return the quarantine table spec for a raw table.

    The key includes a content hash, since a source key can be reloaded and quarantined again.
    """
    audit_columns = {
        "reason": "string",
        "cause_columns": "string",
        "row_hash": "bigint",
    }
    columns = {**source.columns, "row_key": "string", **audit_columns}
    return TableSpec(
        layer="quarantine",
        name=source.name,
        columns=columns,
        key=("row_key", "row_hash"),
    )


def repair_warehouse(warehouse: Warehouse, as_of: date) -> RunResult:
    """Quarantine rows that fail a staging check, cascading to their child rows, then refresh.

    Adopted tables are read-only, so the repair fails if one contains such rows.
    """
    rejected = _find_rows_to_quarantine(Catalog(warehouse))
    specs = {name: RAW_TABLES[name] for name in rejected}
    quarantine_writes = [
        partial(
            warehouse.table(quarantine_spec_for(specs[name])).insert_new, rejected[name]
        )
        for name in rejected
    ]
    run_concurrently(warehouse.spark, quarantine_writes)

    warehouse.table(PRICE_FACT).remove(
        rejected[RAW_DAILY_PRICES.name].selectExpr("id AS price_id")
    )
    for name in reversed(rejected):
        warehouse.table(specs[name]).remove(rejected[name])
    return refresh_warehouse(warehouse, as_of)


def read_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Return the source table, key, reason and failing columns of every quarantined row."""
    return union_all(
        warehouse.read(quarantine_spec_for(spec)).select(
            F.lit(name).alias("table_name"), "row_key", "reason", "cause_columns"
        )
        for name, spec in RAW_TABLES.items()
    )


def _find_rows_to_quarantine(catalog: Catalog) -> dict[str, DataFrame]:
    """Return the materialized rows to quarantine for each raw table, parent tables first."""
    staging_report = quality_report(catalog, models_in("staging"))
    rejected = {}
    for model in models_in("staging"):
        spec = RAW_TABLES[MODELS[model].inputs[0]]
        (key,) = spec.key
        rejected_parent_keys = {
            name: rejected[parent.name].select(name)
            for name, parent in spec.parents.items()
        }
        df = find_rows_with_violations(
            catalog, model, staging_report, wanted=rejected_parent_keys.values()
        )
        df = df.withColumnRenamed(catalog[model].columns[0], key)
        for column, keys in rejected_parent_keys.items():
            flagged_keys = keys.distinct().withColumn(f"lost_{column}", F.lit(True))
            df = skew_join(
                df, flagged_keys, [column], "left", spread_by=key, sample=catalog[model]
            )

        is_invalid = F.size("faults") > 0
        failing_columns = F.array_join(
            F.sort_array(F.array_distinct("faults.column_name")), ","
        )
        orphan_columns = concat_matching_names(
            {column: F.col(f"lost_{column}") for column in sorted(spec.parents)}
        )
        annotated = df.select(
            *spec.columns,
            F.col(key).cast("string").alias("row_key"),
            F.when(is_invalid, "failed_check")
            .otherwise("parent_moved")
            .alias("reason"),
            F.when(is_invalid, failing_columns)
            .otherwise(orphan_columns)
            .alias("cause_columns"),
            F.xxhash64(*spec.columns).alias("row_hash"),
        )
        rejected[spec.name] = materialize(annotated.filter("cause_columns <> ''"))
    return rejected
