"""Reconciliation checks between related tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.conditions import (
    any_of,
    first_matching_name,
    concat_matching_names,
)
from tapehouse.functions.money import AMOUNT_TOTAL
from tapehouse.ingest.feeds import conform
from tapehouse.ingest.prices import round_prices
from tapehouse.operators.keyed import first_per_key
from tapehouse.operators.skew import skew_join
from tapehouse.sources.schemas import BAR_KEY, BAR_VALUES, RAW_TRADES
from tapehouse.sources.spec import RawTableSpec

# Maps each trade column to the order column it must match.
_TRADE_TO_ORDER_COLUMNS = {
    "account_id": "account_id",
    "symbol": "symbol",
    "trade_type": "order_type",
}


def reconcile_orders(orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile orders against their trades, returning one row per order and issue.

    Trades are aggregated per order before the join. Comparing the min and max is sufficient:
    a trade differs from the order's value if and only if one of those two does.
    """
    is_wrong_amount = F.col("total_amount") != F.col("quantity") * F.col("price")
    trade_stats = trades.groupBy("order_id").agg(
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("traded_quantity"),
        F.min("traded_at").alias("first_traded_at"),
        F.bool_or(is_wrong_amount).alias("has_wrong_amount"),
        *(F.min(column).alias(f"min_{column}") for column in _TRADE_TO_ORDER_COLUMNS),
        *(F.max(column).alias(f"max_{column}") for column in _TRADE_TO_ORDER_COLUMNS),
    )
    issues = F.array(
        *(F.when(condition, issue) for issue, condition in _order_rules().items())
    )
    return (
        orders.join(trade_stats, "order_id", "left")
        .fillna(0, ["trade_count", "traded_quantity"])
        .select(
            "order_id",
            F.explode(issues).alias("issue"),
            "trade_count",
            "traded_quantity",
        )
        .filter("issue IS NOT NULL")
    )


def _order_rules() -> dict[str, Column]:
    """Return the condition for each issue. Comparisons with null do not flag an issue."""
    status = F.col("status")
    order_qty = F.col("quantity")
    traded_qty = F.col("traded_quantity")
    has_trades = F.col("trade_count") > 0
    mismatches = (
        F.col(order_column) != F.col(f"{agg_name}_{trade_column}")
        for trade_column, order_column in _TRADE_TO_ORDER_COLUMNS.items()
        for agg_name in ("min", "max")
    )
    return {
        "no_trades": status.isin("filled", "partial") & ~has_trades,
        "cancelled_but_traded": (status == "cancelled") & has_trades,
        "underfilled": (status == "filled") & has_trades & (traded_qty < order_qty),
        "overfilled": has_trades & (traded_qty > order_qty),
        "details_differ": any_of(mismatches),
        "traded_early": F.col("first_traded_at") < F.col("created_at"),
        "wrong_amount": F.col("has_wrong_amount"),
    }


def find_duplicate_bookings(trades: DataFrame) -> DataFrame:
    """Find executions booked under multiple trade IDs, which the marts overcount.

    Trades are duplicates if they match on every column except the ID. Trades with a null order ID
    or timestamp cannot be matched reliably and are excluded.
    """
    execution_columns = [name for name in RAW_TRADES.columns if name != "trade_id"]
    overstated_amount = F.sum("total_amount") - F.max("total_amount")
    return (
        trades.filter("order_id IS NOT NULL AND traded_at IS NOT NULL")
        .groupBy(*execution_columns)
        .agg(
            F.count("*").alias("bookings"),
            F.min("trade_id").alias("first_trade_id"),
            F.max("trade_id").alias("last_trade_id"),
            overstated_amount.cast(AMOUNT_TOTAL).alias("overstated_amount"),
        )
        .filter("bookings > 1")
    )


def find_unapplied_changes(
    feed: DataFrame, target: RawTableSpec, stored: DataFrame
) -> DataFrame:
    """Find feed lines that change an existing key's values, which insert-only loads ignore.

    Values are compared after casting to the target types. Lines with invalid values are excluded
    because they belong in quarantine. A missing timestamp does not count as a change.
    """
    (key,) = target.key
    valid_lines = conform(feed, target, loaded_at=None).filter("bad_columns = ''")
    existing = stored.select(key, F.struct(*target.columns).alias("stored"))
    change_conditions = {
        name: ~F.equal_null(name, f"stored.{name}") for name in target.columns
    }
    change_conditions[target.time_column] &= F.isnotnull(target.time_column)
    return (
        skew_join(
            valid_lines, existing, [key], "inner", spread_by="line_no", sample=feed
        )
        .select(
            F.lit(target.name).alias("table_name"),
            "line_no",
            F.col(key).alias("record_key"),
            concat_matching_names(change_conditions).alias("changed_columns"),
        )
        .filter("changed_columns <> ''")
    )


def reconcile_archive(archived_bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return bars that differ between the price table and their earliest archived fetch.

    A stored bar is only reported as missing from the archive within its symbol's archived range.
    """
    earliest_bars = round_prices(first_per_key(archived_bars, BAR_KEY, ["fetch_date"]))
    date_ranges = archived_bars.groupBy("symbol").agg(
        F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date")
    )
    stored_bars = (
        prices.join(date_ranges, "symbol")
        .filter("price_date BETWEEN first_date AND last_date")
        .select(*BAR_KEY, F.struct(*BAR_VALUES).alias("stored"))
    )
    diff_columns = concat_matching_names(
        {name: ~F.equal_null(name, f"stored.{name}") for name in BAR_VALUES}
    )
    issue = first_matching_name(
        {
            "missing_in_warehouse": F.isnull("stored"),
            "missing_in_archive": F.isnull("fetch_date"),
            "different": diff_columns != "",
        }
    )
    return (
        earliest_bars.join(stored_bars, list(BAR_KEY), "full")
        .withColumn("issue", issue)
        .filter("issue IS NOT NULL")
        .withColumn(
            "differing_columns", F.when(F.col("issue") == "different", diff_columns)
        )
        .select(*BAR_KEY, "issue", "differing_columns", "fetch_date")
    )
