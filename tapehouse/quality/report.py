"""Run multiple data quality checks in a single Spark query."""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.conditions import concat_matching_names
from tapehouse.operators.keyed import union_all
from tapehouse.quality.checks import (
    Check,
    Relations,
    Relationship,
    RowCheck,
    ValueCountCheck,
    Unique,
    fails_any,
)
from tapehouse.quality.suites import OPTIONAL_BAR_CHECKS, get_declared_checks
from tapehouse.sources.scratch import create_summary_df

log = logging.getLogger(__name__)

REPORT_COLUMNS = {
    "model": "string",
    "column_name": "string",
    "check_name": "string",
    "failures": "bigint",
    "passed": "boolean",
}

# Row checks rarely fail, so they share one check_no. Each value lists the checks a row failed.
_ROW_CHECKS_SENTINEL = -1


class CheckResult(NamedTuple):
    """A check and its failure count."""

    check: Check
    failures: int


@dataclass(frozen=True)
class QualityReport:
    """The results of a set of checks."""

    results: tuple[CheckResult, ...] = ()

    @property
    def failed(self) -> list[CheckResult]:
        """The results with at least one failure."""
        return [result for result in self.results if result.failures]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failed

    def of_model(self, model: str) -> "QualityReport":
        """Return the report filtered to one model."""
        return QualityReport(tuple(r for r in self.results if r.check.model == model))

    def __add__(self, other: "QualityReport") -> "QualityReport":
        return QualityReport(self.results + other.results)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per check."""
        rows = [
            (c.model, c.column, c.name, count, count == 0) for c, count in self.results
        ]
        return create_summary_df(spark, rows, REPORT_COLUMNS)


def count_failures(relations: Relations, checks: Sequence[Check]) -> DataFrame:
    """Return ``(check_no, failures)`` by index in ``checks``. Passing checks may have no row."""
    value_checks = {
        i: check for i, check in enumerate(checks) if isinstance(check, ValueCountCheck)
    }
    failure_dfs = [
        check.offenders(relations).select(
            F.lit(i).alias("check_no"), F.lit(1).alias("failures")
        )
        for i, check in enumerate(checks)
        if i not in value_checks
    ]
    if value_checks:
        failure_dfs.append(_count_failures_by_value(relations, value_checks))
    return (
        union_all(failure_dfs)
        .groupBy("check_no")
        .agg(F.sum("failures").alias("failures"))
    )


def _count_failures_by_value(
    relations: Relations, checks: Mapping[int, ValueCountCheck]
) -> DataFrame:
    """Count failures per check and value, using one scan per model and a single shuffle.

    Partial aggregation before the shuffle prevents hot keys from causing skew.
    """
    check_nos_by_type = defaultdict(list)
    for check_no, check in checks.items():
        check_nos_by_type[type(check)].append(check_no)
    failure_exprs = (
        F.when(
            F.col("check_no").isin(check_nos), check_type.failures(F.col("occurrences"))
        )
        for check_type, check_nos in check_nos_by_type.items()
    )
    fk_to_pk = _parent_key_checks(checks)
    checks_to_scan = {
        i: check for i, check in checks.items() if i not in fk_to_pk.values()
    }
    # Reuse each foreign key check's parent rows as counts for the parent's uniqueness check.
    pk_check_exprs = (
        F.when(F.col("check_no") == fk_no, pk_no) for fk_no, pk_no in fk_to_pk.items()
    )
    in_parent = F.col("excuses") > 0
    failed_checks = F.when(
        F.col("check_no") == _ROW_CHECKS_SENTINEL,
        F.split("value", ",").cast("array<int>"),
    )
    return (
        _explode_check_values(relations, checks_to_scan)
        .groupBy("check_no", "value")
        .agg(F.count("*").alias("occurrences"), F.count_if("excuses").alias("excuses"))
        .select(
            F.coalesce(F.when(~in_parent, F.col("check_no")), *pk_check_exprs).alias(
                "check_no"
            ),
            F.when(in_parent, F.col("excuses"))
            .otherwise(F.col("occurrences"))
            .alias("occurrences"),
            failed_checks.alias("listed"),
        )
        .filter("check_no IS NOT NULL")
        .withColumn("check_no", F.explode(F.coalesce("listed", F.array("check_no"))))
        .select("check_no", F.coalesce(*failure_exprs).alias("failures"))
    )


def _parent_key_checks(checks: Mapping[int, ValueCountCheck]) -> dict[int, int]:
    """Map ``Relationship`` checks to the ``Unique`` checks that reuse their counts, by index."""
    fk_check_nos = {
        Unique(check.parent, check.column): i
        for i, check in checks.items()
        if type(check) is Relationship
    }
    unique_checks = {i: check for i, check in checks.items() if type(check) is Unique}
    return {
        fk_check_nos[check]: i
        for i, check in unique_checks.items()
        if check in fk_check_nos
    }


def _explode_check_values(
    relations: Relations, checks: Mapping[int, ValueCountCheck]
) -> DataFrame:
    """Unpivot the models into one ``(check_no, value, excuses)`` row per value to count."""
    entries_by_model = defaultdict(list)
    row_checks_by_model = defaultdict(dict)
    false_lit, true_lit = F.lit(False), F.lit(True)
    for check_no, check in checks.items():
        if isinstance(check, RowCheck):
            row_checks_by_model[check.model][str(check_no)] = check
            continue
        entry = F.lit(check_no), check.tallied()
        entries_by_model[check.model].append((*entry, false_lit))
        if check.excused_by():
            entries_by_model[check.excused_by()].append((*entry, true_lit))
    for model, row_checks in row_checks_by_model.items():
        failed_checks = concat_matching_names(
            {check_no: check.fails() for check_no, check in row_checks.items()}
        )
        value = F.when(fails_any(list(row_checks.values())), failed_checks)
        entries_by_model[model].append((F.lit(_ROW_CHECKS_SENTINEL), value, false_lit))
    scans = (
        relations[model].select(F.stack(F.lit(len(entries)), *chain(*entries)))
        for model, entries in entries_by_model.items()
    )
    return (
        union_all(scans)
        .toDF("check_no", "value", "excuses")
        .filter("value IS NOT NULL")
    )


def run_checks(relations: Relations, checks: Sequence[Check]) -> QualityReport:
    """Run the checks eagerly, log any failures and return all results."""
    if not checks:
        return QualityReport()
    failure_counts = dict(count_failures(relations, checks).collect())
    results = (
        CheckResult(check, failure_counts.get(i, 0)) for i, check in enumerate(checks)
    )
    report = QualityReport(tuple(results))
    for check, count in report.failed:
        log.info(
            "%s.%s fails %s %d time(s)", check.model, check.column, check.name, count
        )
    if not report.passed:
        log.warning("%d of %d checks failed", len(report.failed), len(checks))
    return report


def quality_report(
    relations: Relations, models: Collection[str], include_bar_checks: bool = False
) -> QualityReport:
    """Run the declared checks for the given models, optionally including their bar checks."""
    optional_checks = [
        check
        for check in OPTIONAL_BAR_CHECKS
        if include_bar_checks and check.model in models
    ]
    return run_checks(relations, [*get_declared_checks(models), *optional_checks])
