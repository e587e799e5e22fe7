"""Group each account's orders into trading sessions separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.money import VALUE_TOTAL
from tapehouse.sources.spec import TableSpec, by_day
from tapehouse.sources.table import Table
from tapehouse.sources.warehouse import Warehouse
from tapehouse.streaming.runner import IncrementalAggregator, run_stream_into_table

# A gap of exactly this duration does not end a session.
SESSION_GAP = "30 minutes"

# Partitioning by session end lets each batch prune sessions that are too old to be affected.
SESSIONS = TableSpec(
    layer="live",
    name="trading_sessions",
    columns={
        "account_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "total_orders": "bigint",
        "cancelled_orders": "bigint",
        "order_amount": "decimal(31,2)",
        "batch_id": "bigint",
    },
    key=("account_id", "session_end"),
    partitioning=by_day("session_end"),
)


def session_pieces(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders into partial sessions per account and ``SESSION_GAP`` tumbling window.

    An account's orders in one window always belong to the same session. Each account yields at most
    48 partial sessions per day, regardless of order volume.
    """
    return (
        orders.filter("account_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(
            "account_id", F.window("created_at", SESSION_GAP)["start"].alias("period")
        )
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            F.count("*").alias("total_orders"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled_orders"),
            F.zeroifnull(F.sum(F.col("quantity") * F.col("price"))).alias(
                "order_amount"
            ),
        )
        .drop("period")
    )


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most ``SESSION_GAP`` apart."""
    account_window = Window.partitionBy("account_id").orderBy(
        "session_start", "session_end"
    )
    active_until = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.col("session_start") > F.col("active_until") + _session_gap_interval()
    )
    return (
        pieces.withColumn("active_until", active_until)
        .withColumn("session_no", F.count_if(is_new_session).over(account_window))
        .groupBy("account_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("cancelled_orders").alias("cancelled_orders"),
            F.sum("order_amount").cast(VALUE_TOTAL).alias("order_amount"),
        )
        .drop("session_no")
    )


def maintain_sessions(warehouse: Warehouse, orders: DataFrame) -> None:
    """Incrementally update ``SESSIONS``. A late order may extend a stored session or merge two."""
    aggregator = IncrementalAggregator(
        warehouse.table(SESSIONS),
        session_pieces,
        join_pieces,
        _find_sessions_within_gap,
    )
    run_stream_into_table(warehouse, aggregator.table, orders, aggregator)


def _find_sessions_within_gap(sessions: Table, pieces: DataFrame) -> DataFrame:
    """Find stored sessions within the gap of a new partial session, joining on account and day."""

    def explode_date_range(start_col: str, end_col: str) -> Column:
        return F.explode(
            F.sequence(F.col(start_col).cast("date"), F.col(end_col).cast("date"))
        )

    search_ranges = pieces.select(
        F.col("account_id").alias("ordering_account"),
        (F.col("session_start") - _session_gap_interval()).alias("earliest"),
        (F.col("session_end") + _session_gap_interval()).alias("latest"),
    )
    existing_sessions = sessions.read_since(
        search_ranges.withColumnRenamed("earliest", "session_end")
    )
    overlap_condition = F.expr(
        "account_id = ordering_account AND day = reached_day "
        "AND session_end >= earliest AND session_start <= latest"
    )
    return (
        existing_sessions.withColumn(
            "day", explode_date_range("session_start", "session_end")
        )
        .join(
            search_ranges.withColumn(
                "reached_day", explode_date_range("earliest", "latest")
            ),
            overlap_condition,
            "left_semi",
        )
        .drop("day")
        .distinct()
    )


def _session_gap_interval() -> Column:
    return F.expr(f"INTERVAL {SESSION_GAP}")
