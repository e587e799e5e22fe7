"""Build and validate every model, for example after a code change."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.models.catalog import MODELS, Catalog
from tapehouse.operators.keyed import union_all
from tapehouse.quality.checks import Relationship
from tapehouse.quality.report import QualityReport, quality_report
from tapehouse.quality.suites import get_declared_checks
from tapehouse.sources.scratch import create_summary_df
from tapehouse.sources.warehouse import Warehouse

_STATUS_COLUMNS = {"model": "string", "status": "string", "checks_failed": "bigint"}


@dataclass(frozen=True)
class BuildResult:
    """Check results for each built model. Models missing from ``built`` were skipped."""

    catalog: Catalog
    built: Mapping[str, QualityReport]

    @property
    def passed(self) -> bool:
        """Whether all checks passed, which implies that no model was skipped."""
        return all(report.passed for report in self.built.values())

    def status(self, model: str) -> str:
        """Return the model's build status: 'passed', 'failed' or 'skipped'."""
        if model not in self.built:
            return "skipped"
        return "passed" if self.built[model].passed else "failed"

    def to_frame(self) -> DataFrame:
        """Return one row per model with its status and, if built, row and failed check counts."""
        failed_counts = {
            name: len(report.failed) for name, report in self.built.items()
        }
        rows = [(name, self.status(name), failed_counts.get(name)) for name in MODELS]
        row_counts = union_all(
            self.catalog[name].agg(
                F.lit(name).alias("model"), F.count("*").alias("row_count")
            )
            for name in self.built
        )
        return (
            create_summary_df(self.catalog.warehouse.spark, rows, _STATUS_COLUMNS)
            .join(row_counts, "model", "left")
            .select("model", "status", "row_count", "checks_failed")
        )


def get_dependencies(name: str) -> set[str]:
    """Return the upstream models that must pass first: inputs and, for a fact, its dimensions."""
    dependencies = {source for source in MODELS[name].inputs if source in MODELS}
    if MODELS[name].layer == "core":
        dependencies |= {
            check.parent for check in get_declared_checks([name], Relationship)
        }
    return dependencies


def build_and_test(
    warehouse: Warehouse, as_of: date, full_refresh: bool = False
) -> BuildResult:
    """Build and validate models in dependency order, skipping any downstream of a failure."""
    catalog = Catalog(warehouse, as_of)
    built: dict[str, QualityReport] = {}
    while True:
        passed = {name for name, report in built.items() if report.passed}
        ready = [
            name
            for name in MODELS
            if name not in built and get_dependencies(name) <= passed
        ]
        if not ready:
            return BuildResult(catalog, built)
        catalog.publish(ready, full_refresh)
        report = quality_report(catalog, ready)
        built |= {name: report.of_model(name) for name in ready}
