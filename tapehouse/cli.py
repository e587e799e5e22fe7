"""Command-line interface. Commands exit with status 1 on bad data so that a scheduler can stop."""

import argparse
import inspect
import logging
import textwrap
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.ingest import archive, feeds, fetch_files, prices, replay
from tapehouse.models import price_fact
from tapehouse.models.account_history import track_account_changes
from tapehouse.models.catalog import MODELS, Catalog, models_in, select_models
from tapehouse.models.core import PRICE_FACT
from tapehouse.models.late_trades import merge_late_trades
from tapehouse.named_queries import named_queries
from tapehouse.plans.build import build_and_test
from tapehouse.plans.diagnosis import audit_archive, store_failing_rows
from tapehouse.plans.refresh import (
    refresh_warehouse,
    run_daily,
    summarize_stored_tables,
)
from tapehouse.plans.repair import read_quarantined_rows, repair_warehouse
from tapehouse.quality.freshness import raw_table_freshness
from tapehouse.quality.report import quality_report
from tapehouse.session import build_session
from tapehouse.sources import schemas
from tapehouse.sources.inputs import InputFolder
from tapehouse.sources.spec import TableSpec
from tapehouse.sources.table import Table
from tapehouse.sources.warehouse import Warehouse
from tapehouse.streaming import candles, fills, loads, marts, sessions

PREVIEW_ROWS = 200

STREAMS = (
    "prices",
    "orders",
    "daily-trading",
    "account-summary",
    "stock-snapshot",
    "candles",
    "order-fills",
    "sessions",
)


def _show_summary(summary: DataFrame) -> None:
    """Print a small summary (one row per model, check, day or outcome) in full."""
    summary.show(max(summary.count(), 1), truncate=False)


def _output_result(df: DataFrame, args: Namespace) -> bool:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(PREVIEW_ROWS, truncate=False)
    return True


def _print_report_summary(report: Table, df: DataFrame, *group_cols: str) -> bool:
    """Print grouped row counts for ``df`` and the report's path. Return True if ``df`` is empty."""
    count = df.count()
    if count:
        _show_summary(df.groupBy(*group_cols).count().orderBy(*group_cols))
        print(f"{count} row(s) in {report.path}")
    return count == 0


def _print_failure_summary(warehouse: Warehouse, payloads: DataFrame) -> bool:
    report = warehouse.table(prices.FAILED_FETCHES)
    return _print_report_summary(
        report, report.read(near=payloads), "fetch_date", "failed_stage"
    )


def _read_payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    payloads = InputFolder(spark, args.inputs).payloads
    return (
        payloads.filter(F.col("fetch_date") == args.fetch_date)
        if args.fetch_date
        else payloads
    )


def _adopt(spark: SparkSession, args: Namespace) -> bool:
    """Initialize a warehouse from the raw tables in an input folder, read in place or copied."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.copy:
        warehouse.copy_from(args.inputs)
    else:
        warehouse.adopt(args.inputs)
    return True


def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """Archive and load the vendor's responses, then store the list of symbols that failed."""
    warehouse = Warehouse(spark, args.warehouse)
    payloads = _read_payloads(spark, args)
    if args.init:
        all_feeds = InputFolder(spark, args.inputs).feeds
        outcomes = feeds.load_reference_data(warehouse, all_feeds, args.loaded_at)
        _show_summary(
            outcomes.groupBy("table_name", "outcome")
            .count()
            .orderBy("table_name", "outcome")
        )
    prices.store_failures(
        warehouse, prices.ingest_prices(warehouse, payloads, args.loaded_at)
    )
    return _print_failure_summary(warehouse, payloads)


def _fallback(spark: SparkSession, args: Namespace) -> bool:
    """Load one day's responses, falling back to the bar archive for stocks whose fetch failed."""
    warehouse = Warehouse(spark, args.warehouse)
    payloads = _read_payloads(spark, args)
    load_results = replay.load_with_fallback(warehouse, payloads, None, args.loaded_at)
    _print_failure_summary(warehouse, payloads)
    _show_summary(
        load_results.groupBy("source").agg(
            F.count("*").alias("stocks"), F.sum("bars_added")
        )
    )
    return load_results.filter("source = 'none'").isEmpty()


def _replay(spark: SparkSession, args: Namespace) -> bool:
    """Backfill missing bars in the raw price table from one of the warehouse's archives."""
    added_bars = replay.replay_archive(Warehouse(spark, args.warehouse), args.format)
    print(f"{added_bars.count()} bar(s) added")
    return True


def _replay_files(spark: SparkSession, args: Namespace) -> bool:
    """Backfill missing bars in the raw price table from a folder of per-fetch files."""
    added_bars = fetch_files.replay_fetch_files(
        Warehouse(spark, args.warehouse), args.files
    )
    print(f"{added_bars.count()} bar(s) added")
    return True


def _compact_files(spark: SparkSession, args: Namespace) -> bool:
    """Compact a folder of per-fetch files into the bar archive and record each fetch's status."""
    warehouse = Warehouse(spark, args.warehouse)
    fetches = fetch_files.compact_fetch_files(warehouse, args.files)
    report = warehouse.store_report("compacted_fetches", fetches)
    _print_report_summary(report, report.read(), "json_state", "parquet_state")
    return report.read().filter("bars_kept = 0").isEmpty()


def _review(spark: SparkSession, args: Namespace) -> bool:
    """Store the fetch plan, vendor restatements and an archive-to-price-table reconciliation."""
    warehouse = Warehouse(spark, args.warehouse)
    audit_results = warehouse.store_report(
        "archive_review", audit_archive(warehouse)
    ).read()
    _show_summary(audit_results.groupBy().sum())
    print(f"reports in {warehouse.root}/reports")
    return True


def _diagnose(spark: SparkSession, args: Namespace) -> bool:
    """Store every raw row that fails the quality gate, along with the failed check."""
    warehouse = Warehouse(spark, args.warehouse)
    staging_report = quality_report(
        Catalog(warehouse), models_in("staging"), args.bar_checks
    )
    report = store_failing_rows(warehouse, staging_report)
    return _print_report_summary(
        report, report.read(), "model", "column_name", "check_name"
    )


def _repair(spark: SparkSession, args: Namespace) -> bool:
    """Quarantine raw rows that fail the quality gate, along with their dependents, then refresh."""
    warehouse = Warehouse(spark, args.warehouse)
    result = repair_warehouse(warehouse, args.as_of)
    _show_summary(
        read_quarantined_rows(warehouse)
        .groupBy("table_name", "reason")
        .count()
        .orderBy("table_name")
    )
    print(f"run {result.status}")
    return result.status == "passed"


def _track_accounts(spark: SparkSession, args: Namespace) -> bool:
    """Apply the account feed to the account history table."""
    feed = InputFolder(spark, args.inputs).read(schemas.ACCOUNT_FEED)
    track_account_changes(Warehouse(spark, args.warehouse), feed)
    return True


def _publish(spark: SparkSession, args: Namespace) -> bool:
    """Refresh layers or models without running quality checks."""
    catalog = Catalog(Warehouse(spark, args.warehouse), args.as_of)
    catalog.publish(select_models(args.models), args.full_refresh)
    return True


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the quality checks declared for layers or models."""
    catalog = Catalog(Warehouse(spark, args.warehouse))
    report = quality_report(catalog, select_models(args.models), args.bar_checks)
    _show_summary(report.to_frame(spark))
    return report.passed


def _freshness(spark: SparkSession, args: Namespace) -> bool:
    """Report the age of the latest row in each raw table."""
    freshness = raw_table_freshness(Warehouse(spark, args.warehouse), args.now)
    _show_summary(freshness)
    return freshness.filter("status = 'error'").isEmpty()


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Refresh the core and mart layers if staging passes its checks."""
    warehouse = Warehouse(spark, args.warehouse)
    result = refresh_warehouse(
        warehouse, args.as_of, args.full_refresh, args.bar_checks
    )
    _show_summary(result.to_frame(spark))
    return result.status == "passed"


def _daily(spark: SparkSession, args: Namespace) -> bool:
    """Ingest the vendor's responses, then refresh if they all loaded or fail-safe mode is on."""
    warehouse = Warehouse(spark, args.warehouse)
    payloads = _read_payloads(spark, args)
    options = {"fail_safe": args.fail_safe, "bar_checks": args.bar_checks}
    result = run_daily(warehouse, payloads, args.as_of, args.loaded_at, **options)
    _print_failure_summary(warehouse, payloads)
    _show_summary(summarize_stored_tables(warehouse, result))
    print(f"run {result.status}")
    return result.status == "passed"


def _build(spark: SparkSession, args: Namespace) -> bool:
    """Build and check every model, skipping only those downstream of a failed model."""
    result = build_and_test(
        Warehouse(spark, args.warehouse), args.as_of, args.full_refresh
    )
    _show_summary(result.to_frame())
    return result.passed


def _catch_up(spark: SparkSession, args: Namespace) -> bool:
    """Backfill the price fact table with late-arriving bars and the history of new symbols."""
    warehouse = Warehouse(spark, args.warehouse)
    staged_prices = Catalog(warehouse)["stg_daily_prices"]
    added_bars = price_fact.backfill_price_fact(
        warehouse.table(PRICE_FACT), staged_prices
    )
    print(f"{added_bars.count()} bar(s) added")
    return True


def _restate(spark: SparkSession, args: Namespace) -> bool:
    """Upsert the vendor's latest archived values into the price fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    archived_bars = warehouse.read(archive.BAR_ARCHIVE)
    price_fact.merge_restatements(
        warehouse.table(PRICE_FACT), archived_bars, args.loaded_at
    )
    return True


def _late_trades(spark: SparkSession, args: Namespace) -> bool:
    """Load the trade feed and restate the affected rows of the daily trading mart."""
    feed = InputFolder(spark, args.inputs).read(schemas.TRADE_FEED)
    merge_late_trades(Warehouse(spark, args.warehouse), feed, args.loaded_at)
    return True


def _stream(spark: SparkSession, args: Namespace) -> bool:
    """Run one streaming job over the input files that it has not processed yet."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = InputFolder(spark, args.inputs)

    def read_stream(spec: TableSpec) -> DataFrame:
        return inputs.stream(spec, args.files_per_batch)

    match args.job:
        case "prices":
            loads.ingest_new_payloads(
                warehouse, read_stream(schemas.PRICE_PAYLOADS), args.loaded_at
            )
        case "orders":
            feed = read_stream(schemas.ORDER_FEED)
            loads.load_new_lines(warehouse, schemas.RAW_ORDERS, feed, args.loaded_at)
        case "daily-trading":
            marts.maintain_daily_trading(
                warehouse, read_stream(schemas.RAW_TRADES), inputs.stocks
            )
        case "account-summary":
            marts.maintain_account_summary(
                warehouse, read_stream(schemas.RAW_TRADES), inputs.accounts
            )
        case "stock-snapshot":
            marts.maintain_stock_snapshot(
                warehouse, read_stream(schemas.RAW_DAILY_PRICES)
            )
        case "candles":
            candles.maintain_candles(warehouse, read_stream(schemas.RAW_TRADES))
        case "order-fills":
            orders = read_stream(schemas.RAW_ORDERS)
            trades = read_stream(schemas.RAW_TRADES)
            fills.maintain_order_fills(warehouse, orders, trades)
        case "sessions":
            sessions.maintain_sessions(warehouse, read_stream(schemas.RAW_ORDERS))
    return True


def _sql(spark: SparkSession, args: Namespace) -> bool:
    """Run a SQL query over the raw tables and the published models."""
    warehouse = Warehouse(spark, args.warehouse)
    available_models = [
        name for name, m in MODELS.items() if not m.table or warehouse.has(m.table)
    ]
    Catalog(warehouse).expose([*schemas.RAW_TABLES, *available_models])
    return _output_result(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> bool:
    """Run a named query. ``tapehouse --queries`` describes what each one returns."""
    return _output_result(named_queries()[args.name](spark, args.inputs), args)


def _arguments(now: datetime) -> dict[str, dict]:
    """Return all argument definitions. This is the only place that uses the current time."""
    date_options = {"type": date.fromisoformat, "metavar": "DATE"}
    time_options = {"type": datetime.fromisoformat, "metavar": "TIME", "default": now}
    return {
        "--warehouse": {"required": True, "help": "the warehouse's root folder"},
        "--inputs": {"required": True, "help": "the folder of <table>.parquet inputs"},
        "--output": {"help": "write the whole result as Parquet to this new folder"},
        "--init": {"action": "store_true", "help": "first load the four feeds"},
        "--full-refresh": {"action": "store_true", "help": "rebuild the price fact"},
        "--copy": {
            "action": "store_true",
            "help": "copy the tables, so that repair can work",
        },
        "--fail-safe": {
            "action": "store_true",
            "help": "use the archive where the vendor failed",
        },
        "--bar-checks": {
            "action": "store_true",
            "help": "also check bars' keys and price order",
        },
        "--as-of": {
            **date_options,
            "default": now.date(),
            "help": "the end of the 30-day window",
        },
        "--fetch-date": {**date_options, "help": "use only the responses of this day"},
        "--loaded-at": {**time_options, "help": "the load time given to new rows"},
        "--now": {**time_options, "help": "the time to measure ages from"},
        "--files": {
            "required": True,
            "help": "the folder of raw/<format>/symbol=*/date=* files",
        },
        "--files-per-batch": {"type": int, "help": "the most files in one batch"},
        "models": {
            "nargs": "*",
            "help": "staging, core, mart or model names; all by default",
        },
        "format": {"choices": ("json", "parquet")},
        "job": {"choices": STREAMS},
        "name": {
            "choices": sorted(named_queries()),
            "metavar": "NAME",
            "help": "the query",
        },
        "statement": {"help": "the query's text"},
    }


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], bool], str]] = {
    "adopt": (_adopt, "--warehouse --inputs --copy"),
    "ingest": (_ingest, "--warehouse --inputs --init --fetch-date --loaded-at"),
    "fallback": (_fallback, "--warehouse --inputs --fetch-date --loaded-at"),
    "replay": (_replay, "format --warehouse"),
    "replay-files": (_replay_files, "--warehouse --files"),
    "compact-files": (_compact_files, "--warehouse --files"),
    "review": (_review, "--warehouse"),
    "publish": (_publish, "models --warehouse --as-of --full-refresh"),
    "check": (_check, "models --warehouse --bar-checks"),
    "diagnose": (_diagnose, "--warehouse --bar-checks"),
    "repair": (_repair, "--warehouse --as-of"),
    "freshness": (_freshness, "--warehouse --now"),
    "refresh": (_refresh, "--warehouse --as-of --full-refresh --bar-checks"),
    "daily": (
        _daily,
        "--warehouse --inputs --fetch-date --as-of --loaded-at --fail-safe --bar-checks",
    ),
    "build": (_build, "--warehouse --as-of --full-refresh"),
    "catch-up": (_catch_up, "--warehouse"),
    "restate": (_restate, "--warehouse --loaded-at"),
    "late-trades": (_late_trades, "--warehouse --inputs --loaded-at"),
    "track-accounts": (_track_accounts, "--warehouse --inputs"),
    "stream": (_stream, "job --warehouse --inputs --files-per-batch --loaded-at"),
    "sql": (_sql, "statement --warehouse --output"),
    "query": (_query, "name --inputs --output"),
}


class _DescribeQueries(argparse.Action):
    """Print each named query's description and exit without starting Spark."""

    def __call__(self, parser: argparse.ArgumentParser, *_: object) -> None:
        for name, query in named_queries().items():
            print(
                name,
                textwrap.indent(inspect.getdoc(query), "    "),
                sep="\n",
                end="\n\n",
            )
        parser.exit()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="tapehouse", description=__doc__)
    parser.add_argument(
        "--queries", action=_DescribeQueries, nargs=0, help="describe each query"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    arg_specs = _arguments(datetime.now())
    for name, (handler, arg_names) in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapehouse").setLevel(logging.INFO)
    return 0 if args.run(build_session(args.master), args) else 1
