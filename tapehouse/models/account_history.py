"""SCD Type 2 account dimension, with a new version for each feed line that changes a value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.conditions import any_of
from tapehouse.ingest import feeds
from tapehouse.operators.ordered import OrderedGroups
from tapehouse.operators.skew import skew_join
from tapehouse.sources.schemas import RAW_ACCOUNTS
from tapehouse.sources.scratch import materialize
from tapehouse.sources.spec import Partitioning, TableSpec
from tapehouse.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("user_name", "email", "account_type", "balance")

# Closed versions are immutable, so they are stored in a separate, append-only partition.
ACCOUNT_HISTORY = TableSpec(
    layer="core",
    name="account_history",
    columns={
        "account_id": "string",
        "version": "int",
        **{name: RAW_ACCOUNTS.columns[name] for name in TRACKED_COLUMNS},
        "from_line": "bigint",
        "to_line": "bigint",
    },
    key=("account_id", "version"),
    partitioning=Partitioning("is_current", "to_line", "CAST(to_line IS NULL AS INT)"),
)

_MIN_LINE_NO = -(2**63)


def track_account_changes(warehouse: Warehouse, feed: DataFrame) -> None:
    """Apply the feed's valid lines to ``ACCOUNT_HISTORY``, which is seeded from the raw accounts.

    A null field keeps the current value. Lines up to an account's current ``from_line`` are
    skipped as already applied, so replaying a feed is idempotent. Feeds must arrive in line order.
    """
    history = warehouse.table(ACCOUNT_HISTORY)
    if not history.exists():
        initial_version = {
            "version": F.lit(1),
            "from_line": F.lit(None),
            "to_line": F.lit(None),
        }
        history.append(warehouse.accounts.withColumns(initial_version))
    lines_df = feeds.validate_feed(feed, RAW_ACCOUNTS, loaded_at=None, parents={})
    feeds.quarantine(warehouse, RAW_ACCOUNTS, lines_df)
    current_df = history.read().filter("to_line IS NULL").drop("to_line")
    history.merge(
        _build_versions(
            _get_pending_changes(current_df, lines_df.filter("defect IS NULL"))
        )
    )


def _get_pending_changes(current_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Union the unapplied feed lines with the current versions of the accounts in the feed."""
    applied_df = current_df.selectExpr("account_id", "from_line AS applied_through")
    pending_df = (
        skew_join(lines_df, applied_df, ["account_id"], "left", spread_by="line_no")
        .filter("applied_through IS NULL OR line_no > applied_through")
        .selectExpr("account_id", *TRACKED_COLUMNS, "line_no AS from_line")
    )
    affected_df = current_df.join(
        lines_df.select("account_id").distinct(), "account_id"
    )
    changes_df = affected_df.unionByName(pending_df, allowMissingColumns=True)
    return materialize(
        changes_df.withColumn("turn", F.coalesce("from_line", F.lit(_MIN_LINE_NO)))
    )


def _build_versions(changes_df: DataFrame) -> DataFrame:
    """Build the versions that the changes open or close. An account's lines may span many tasks."""
    latest = {
        f"last_{name}": F.when(
            F.isnotnull(name), F.struct("turn", F.col(name).alias("value"))
        )
        for name in TRACKED_COLUMNS
    }
    previous = {name: F.col(f"last_{name}.value") for name in TRACKED_COLUMNS}
    is_stored = F.isnotnull("version")
    has_changes = any_of(
        F.isnotnull(name) & ~F.equal_null(name, old) for name, old in previous.items()
    )
    return (
        OrderedGroups.of(changes_df, ["account_id"], ["turn"])
        .preceding_max(**latest)
        .derive(opens=has_changes & ~is_stored)
        .running_sum(number=F.coalesce("version", F.col("opens").cast("int")))
        .following_min(to_line=F.when(F.col("opens"), F.col("from_line")))
        .rows()
        .filter(F.col("opens") | is_stored & F.isnotnull("to_line"))
        .withColumns({name: F.coalesce(name, old) for name, old in previous.items()})
        .withColumn("version", F.col("number").cast("int"))
    )
