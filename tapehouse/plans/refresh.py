"""Quality-gated warehouse refresh and the daily pipeline that runs it.

Every task is idempotent, so an interrupted run can be recovered by rerunning it.
"""

import logging
from collections import Counter
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.ingest.prices import ingest_prices, store_failures
from tapehouse.ingest.replay import load_with_fallback
from tapehouse.models.catalog import LAYERS, MODELS, Catalog, models_in
from tapehouse.models.core import PRICE_FACT
from tapehouse.models.price_marts import SECTOR_PERFORMANCE, STOCK_PERFORMANCE
from tapehouse.models.trade_marts import ACCOUNT_SUMMARY, DAILY_TRADING
from tapehouse.operators.keyed import union_all
from tapehouse.quality.report import QualityReport, quality_report
from tapehouse.sources.schemas import RAW_DAILY_PRICES
from tapehouse.sources.scratch import materialize, create_summary_df
from tapehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SUMMARY_COLUMNS = {
    "model": "string",
    "layer": "string",
    "refreshed": "boolean",
    "checks_run": "bigint",
    "checks_failed": "bigint",
    "failures": "bigint",
    "run_status": "string",
}

_RUN_LOG_COLUMNS = {
    "fetch_date": "date",
    "symbol": "string",
    "source": "string",
    "bars_added": "bigint",
    "latest_price_date": "date",
    "latest_close_price": "decimal(10,2)",
    "total_volume": "bigint",
    "run_status": "string",
}

# The column to sum as a control total for each table written by a daily run.
_CONTROL_COLUMNS = (
    (RAW_DAILY_PRICES, "close_price"),
    (PRICE_FACT, "close_price"),
    (ACCOUNT_SUMMARY, "total_traded_amount"),
    (DAILY_TRADING, "total_amount"),
    (STOCK_PERFORMANCE, "latest_close_price"),
    (SECTOR_PERFORMANCE, "recent_30d_volume"),
)


@dataclass(frozen=True)
class RunResult:
    """The outcome of a pipeline run.

    ``status`` is 'blocked' if core and the marts were not refreshed, 'failed' if the marts were
    published but failed a check, and 'passed' otherwise. A fail-safe run also sets ``loads``, which
    holds the source and number of bars added for each stock.
    """

    status: str
    refreshed_layers: tuple[str, ...] = ()
    checks: QualityReport = QualityReport()
    failed_fetches: int = 0
    loads: DataFrame | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per model with its refresh status and check counts."""
        rows = []
        for name, model in MODELS.items():
            report = self.checks.of_model(name)
            counts = (
                len(report.results),
                len(report.failed),
                sum(r.failures for r in report.results),
            )
            refreshed = model.layer in self.refreshed_layers
            rows.append((name, model.layer, refreshed, *counts, self.status))
        return create_summary_df(spark, rows, _SUMMARY_COLUMNS)


def refresh_warehouse(
    warehouse: Warehouse,
    as_of: date,
    full_refresh: bool = False,
    bar_checks: bool = False,
) -> RunResult:
    """Validate staging; if it passes, load the price fact, then rebuild and validate the marts."""
    catalog = Catalog(warehouse, as_of)
    catalog.publish(models_in("staging"))
    staging_report = quality_report(catalog, models_in("staging"), bar_checks)
    if not staging_report.passed:
        log.error("Staging failed its checks; core and the marts are left as they were")
        return RunResult("blocked", ("staging",), staging_report)

    catalog.publish(models_in("core") + models_in("mart"), full_refresh)
    mart_report = quality_report(catalog, models_in("mart"))
    return RunResult(
        "passed" if mart_report.passed else "failed",
        LAYERS,
        staging_report + mart_report,
    )


def run_daily(
    warehouse: Warehouse,
    payloads: DataFrame,
    as_of: date,
    loaded_at: datetime,
    fail_safe: bool = False,
    bar_checks: bool = False,
) -> RunResult:
    """Ingest the day's payloads, record failed fetches, and refresh the warehouse if none failed.

    Refreshing with a symbol missing advances the price fact's high-water mark, excluding that bar
    until a catch-up run. ``fail_safe`` accepts this risk, falls back to the archive and continues.
    """
    if fail_safe:
        loads = load_with_fallback(warehouse, payloads, None, loaded_at)
        return replace(
            refresh_warehouse(warehouse, as_of, bar_checks=bar_checks), loads=loads
        )
    failure_count = store_failures(
        warehouse, ingest_prices(warehouse, payloads, loaded_at)
    )
    if failure_count:
        log.error(
            "%d fetch(es) failed; the others are loaded, but nothing is refreshed",
            failure_count,
        )
        return RunResult("blocked", failed_fetches=failure_count)
    return refresh_warehouse(warehouse, as_of, bar_checks=bar_checks)


def backfill_daily_runs(
    warehouse: Warehouse, payloads: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Backfill each fetch date in fail-safe mode, oldest first, for example after an outage.

    Returns one row per run and stock, with the source of its bars and its post-run mart metrics.
    """
    run_logs = [create_summary_df(warehouse.spark, [], _RUN_LOG_COLUMNS)]
    for (fetch_date,) in sorted(payloads.select("fetch_date").distinct().collect()):
        daily_payloads = payloads.filter(F.col("fetch_date") == fetch_date)
        result = run_daily(
            warehouse, daily_payloads, fetch_date, loaded_at, fail_safe=True
        )
        run_log = (
            result.loads.select("symbol", "source", "bars_added")
            .join(warehouse.read(STOCK_PERFORMANCE), "symbol", "left")
            .withColumns(
                {"fetch_date": F.lit(fetch_date), "run_status": F.lit(result.status)}
            )
        )
        run_logs.append(materialize(run_log.select(*_RUN_LOG_COLUMNS)))
    return union_all(run_logs)


def summarize_stored_tables(warehouse: Warehouse, result: RunResult) -> DataFrame:
    """Return each stored table's row count, control total and failed check count after a run."""
    failed_checks = Counter(check.model for check, _ in result.checks.failed)
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("relation"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(column)).cast("decimal(38,2)").alias("control_total"),
            F.lit(failed_checks[table.name]).cast("bigint").alias("failed_checks"),
        )
        for table, column in _CONTROL_COLUMNS
    )
