"""Named data-quality queries. Each takes a SparkSession and the input data directory."""

from collections.abc import Iterator
from datetime import date, datetime
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse import defaults
from tapehouse.functions.conditions import any_of
from tapehouse.models.catalog import MODELS, Catalog, models_in
from tapehouse.operators.keyed import union_all
from tapehouse.quality import checks, price_history, reconciliation
from tapehouse.quality.freshness import raw_table_freshness
from tapehouse.quality.report import quality_report
from tapehouse.quality.suites import get_declared_checks
from tapehouse.sources.inputs import InputFolder
from tapehouse.sources.schemas import (
    ARCHIVED_BARS,
    BAR_KEY,
    FEED_TARGET_TABLES,
    FEED_BY_TABLE,
    RAW_DAILY_PRICES,
)
from tapehouse.sources.warehouse import open_raw_tables


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 60 staging checks.

    These checks gate the refresh, so the report explains why a run was blocked.
    """
    return quality_report(
        Catalog.scratch(spark, data_dir), models_in("staging")
    ).to_frame(spark)


def core_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 39 star schema checks.

    These checks validate the keys and joins that SQL users rely on.
    """
    return quality_report(Catalog.scratch(spark, data_dir), models_in("core")).to_frame(
        spark
    )


def mart_quality_report(
    spark: SparkSession, data_dir: str, as_of: date = defaults.MART_AS_OF
) -> DataFrame:
    """Publish the marts and return the failure count for each of their 20 checks.

    The checks run against the published files, since those are what consumers read.
    """
    catalog = Catalog.scratch(spark, data_dir, as_of)
    catalog.publish(models_in("mart"))
    return quality_report(catalog, models_in("mart")).to_frame(spark)


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = defaults.FRESHNESS_CHECKED_AT
) -> DataFrame:
    """Return the age of each raw table's latest row at ``now``, rated 'pass', 'warn' or 'error'.

    No other check detects a stalled load. The thresholds are one day (warn) and two days (error).
    """
    return raw_table_freshness(open_raw_tables(spark, data_dir), now)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys and their counts for the feeds, bar archive and price table.

    Input duplicates show how much data is resent. A duplicate in the price table is an error.
    """
    inputs = InputFolder(spark, data_dir)
    null_date = F.lit(None).cast("date")
    table_keys = [
        (FEED_BY_TABLE[target.name], target.key, null_date)
        for target in FEED_TARGET_TABLES
    ]
    table_keys += [
        (spec, BAR_KEY, F.col("price_date"))
        for spec in (ARCHIVED_BARS, RAW_DAILY_PRICES)
    ]
    return union_all(
        checks.check_unique(inputs.read(spec), key).select(
            F.lit(spec.name).alias("table_name"),
            F.col(key[0]).alias("key_value"),
            price_date.alias("price_date"),
            "n_records",
        )
        for spec, key, price_date in table_keys
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table, column and row key of each 'not_null' violation in staging."""
    violation_dfs = _find_failing_cells(
        Catalog.scratch(spark, data_dir), checks.NotNull, "string"
    )
    return union_all(violation_dfs).drop("bad_value")


def check_positive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 'positive_value' violation in staging with the invalid value."""
    catalog = Catalog.scratch(spark, data_dir)
    return union_all(_find_failing_cells(catalog, checks.Positive, "decimal(21,2)"))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value that fails an 'accepted_values' check in staging, with its row count.

    Values are reported as stored, since most differ from a valid one only in case or whitespace.
    """
    catalog = Catalog.scratch(spark, data_dir)
    return union_all(
        check.offenders(catalog).select(
            *_source_columns(check), F.col(check.column).alias("bad_value"), "n_records"
        )
        for check in get_declared_checks(models_in("staging"), checks.AcceptedValues)
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 'relationships' violation in staging with the missing parent key."""
    violation_dfs = _find_failing_cells(
        Catalog.scratch(spark, data_dir), checks.Relationship, "string"
    )
    return union_all(violation_dfs).withColumnRenamed("bad_value", "missing_value")


def check_ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose high and low do not bound their other prices.

    ``fails_standard`` is false for bars that ``is_inconsistent_bar`` only matches in strict mode.
    """
    invalid_bars = open_raw_tables(spark, data_dir).prices.filter(
        checks.is_inconsistent_bar(strict=True)
    )
    return invalid_bars.select(
        F.col("id").alias("price_id"),
        *BAR_KEY,
        checks.is_inconsistent_bar().alias("fails_standard"),
    )


def order_trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with their trades, returning one row per order and discrepancy type.

    Both tables can pass their own checks even if, for example, a cancelled order has trades or a
    filled order has too few.
    """
    raw = open_raw_tables(spark, data_dir)
    return reconciliation.reconcile_orders(raw.orders, raw.trades)


def double_booked_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executions that were booked under multiple trade IDs.

    The IDs are unique, so no check detects these duplicates. ``overstated_amount`` is the amount by
    which they inflate the marts.
    """
    return reconciliation.find_duplicate_bookings(
        open_raw_tables(spark, data_dir).trades
    )


def ignored_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records that would update an existing row, with the changed columns.

    Insert-only loads treat these records as duplicates, so the corrections need manual handling.
    """
    inputs = InputFolder(spark, data_dir)
    feeds = inputs.feeds
    return union_all(
        reconciliation.find_unapplied_changes(
            feeds[target.name], target, inputs.read(target)
        )
        for target in FEED_TARGET_TABLES
    )


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each range of consecutive trading days for which a symbol has no bars.

    A ``still_open`` gap means the symbol has stopped loading.
    """
    return price_history.find_bar_gaps(open_raw_tables(spark, data_dir).prices)


def price_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars per load date that arrived too late for the price fact's incremental load.

    Late bars are missing from the marts until a catch-up run, so this shows when one is needed.
    """
    return price_history.summarize_load_delays(open_raw_tables(spark, data_dir).prices)


def _source_columns(check: checks.Check) -> tuple[Column, Column]:
    """Return literal columns naming the raw table and column that a staging check validates."""
    (raw_table,) = MODELS[check.model].inputs
    return F.lit(raw_table).alias("table_name"), F.lit(check.column).alias(
        "column_name"
    )


def _row_key(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("string").alias("row_key")


def _find_failing_cells(
    catalog: Catalog, kind: type[checks.ValueCountCheck], value_type: str
) -> Iterator[DataFrame]:
    """Yield a DataFrame per raw table, with a row per cell failing a staging check of ``kind``.

    All checks on a table share a single scan.
    """

    def build_violation(flag: str, check: checks.ValueCountCheck) -> Column:
        value = F.col(check.column).cast(value_type).alias("bad_value")
        return F.when(F.col(flag), F.struct(*_source_columns(check), value))

    for model in models_in("staging"):
        if checks_by_flag := {
            f"_fails_{i}": check
            for i, check in enumerate(get_declared_checks([model], kind))
        }:
            flagged_df = df = catalog[model]
            for flag, check in checks_by_flag.items():
                flagged_df = check.mark(flagged_df, catalog, flag)
            violations = F.array_compact(
                F.array(*starmap(build_violation, checks_by_flag.items()))
            )
            invalid_df = flagged_df.filter(any_of(map(F.col, checks_by_flag)))
            violations_df = invalid_df.select(_row_key(df), F.inline(violations))
            yield violations_df.select(
                "table_name", "column_name", "row_key", "bad_value"
            )
