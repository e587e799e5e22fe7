"""Match the order stream with the trade stream to track order fills.

Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, both
streams are unioned into one query. Each trade is added to its order's stored totals, or buffered in
a pending table until the order arrives. The only state is the result table and the few trades that
arrived before their orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.keyed import prefilter_stored_keys
from tapehouse.operators.skew import skew_join
from tapehouse.sources.scratch import materialize
from tapehouse.sources.spec import TableSpec, by_day
from tapehouse.sources.table import Table
from tapehouse.sources.warehouse import Warehouse
from tapehouse.streaming.runner import (
    run_stream_into_table,
    is_batch_applied,
    is_compaction_due,
)

FILL_WINDOW = "INTERVAL 1 HOUR"

_ORDER_COLUMNS = {
    "order_id": "string",
    "created_at": "timestamp_ntz",
    "quantity": "int",
}
_FILL_TOTAL_COLUMNS = {
    "fills": "bigint",
    "filled_quantity": "bigint",
    "last_fill_at": "timestamp_ntz",
}
_TRADE_COLUMNS = {
    "trade_id": "string",
    "order_id": "string",
    "traded_at": "timestamp_ntz",
    "shares": "int",
}

FILL_COLUMNS = {**_ORDER_COLUMNS, **_FILL_TOTAL_COLUMNS, "fill_state": "string"}

ORDER_FILLS = TableSpec(
    layer="live",
    name="order_fills",
    columns={**FILL_COLUMNS, "batch_id": "bigint"},
    key=("order_id", "created_at"),
    partitioning=by_day("created_at"),
)

PENDING_TRADES = TableSpec(
    layer="live",
    name="waiting_trades",
    columns={**_TRADE_COLUMNS, "batch_id": "bigint"},
    key=("trade_id",),
    partitioning=by_day("traded_at"),
)


def maintain_order_fills(
    warehouse: Warehouse, orders: DataFrame, trades: DataFrame
) -> None:
    """Aggregate each order's trades within ``FILL_WINDOW`` after its creation into ``ORDER_FILLS``.

    The result is the same whether an order or its trades arrive first.
    """
    fills_table = warehouse.table(ORDER_FILLS)
    pending_table = warehouse.table(PENDING_TRADES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(fills_table, batch_id):
            _match_batch(fills_table, pending_table, batch_df, batch_id)
        pending_table.remove(_match_pending_trades(pending_table, batch_df, batch_id))
        if is_compaction_due(batch_id):
            # Purge trades executed days after their order: the order exists but was never matched.
            existing_order_ids = prefilter_stored_keys(
                fills_table.read(), pending_table.read(), ["order_id"]
            )
            pending_table.remove(
                pending_table.read().join(existing_order_ids, "order_id", "left_semi")
            )

    is_valid = "order_id IS NOT NULL AND quantity > 0"
    valid_orders = orders.filter(is_valid).select(*_ORDER_COLUMNS)
    valid_trades = (
        trades.filter(is_valid)
        .withColumnRenamed("quantity", "shares")
        .select(*_TRADE_COLUMNS)
    )
    events = valid_orders.unionByName(valid_trades, allowMissingColumns=True)
    run_stream_into_table(warehouse, fills_table, events, process_batch)


def _match_batch(
    fills_table: Table, pending_table: Table, batch_df: DataFrame, batch_id: int
) -> None:
    fill_window = F.expr(FILL_WINDOW)
    created_at = F.col("created_at")
    traded_at = F.col("traded_at")
    new_orders = batch_df.filter(created_at.isNotNull()).select(*_ORDER_COLUMNS)
    new_trades = batch_df.filter(traded_at.isNotNull()).select(*_TRADE_COLUMNS)

    orders, trades = new_orders, new_trades
    if fills_table.exists():
        created_at_bounds = F.explode(
            F.array(traded_at - fill_window, traded_at)
        ).alias("created_at")
        existing_orders = fills_table.read(
            near=new_trades.select(created_at_bounds)
        ).select(*_ORDER_COLUMNS, *_FILL_TOTAL_COLUMNS)
        affected_orders = existing_orders.join(
            new_trades.select("order_id").distinct(), "order_id"
        )
        orders = materialize(
            affected_orders.unionByName(new_orders, allowMissingColumns=True)
        )
        trades = new_trades.unionByName(
            _match_pending_trades(pending_table, batch_df, batch_id)
        )

    joined_df = materialize(
        skew_join(
            trades,
            orders.select(*_ORDER_COLUMNS),
            ["order_id"],
            "left",
            spread_by="trade_id",
        )
    )
    fills = joined_df.filter(traded_at.between(created_at, created_at + fill_window))
    # Write the fills table last, because that write marks the batch as applied.
    pending_table.insert_new(
        joined_df.filter(created_at.isNull()).withColumn("batch_id", F.lit(batch_id))
    )
    fills_table.merge(_add_fills(orders, fills).withColumn("batch_id", F.lit(batch_id)))


def _match_pending_trades(
    pending_table: Table, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return pending trades whose order is in the batch, even those outside the fill window."""
    new_orders = batch_df.filter("created_at IS NOT NULL").select("order_id")
    # A replayed batch must exclude the pending trades written by its own earlier attempt.
    pending_trades = (
        pending_table.read()
        .filter(F.col("batch_id") < batch_id)
        .select(*_TRADE_COLUMNS)
    )
    return skew_join(
        pending_trades, new_orders, ["order_id"], "left_semi", spread_by="trade_id"
    )


def _add_fills(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Add fills to each order's running totals and derive its fill state."""
    increments_df = fills.select(
        *_ORDER_COLUMNS,
        F.lit(1).alias("fills"),
        F.col("shares").alias("filled_quantity"),
        F.col("traded_at").alias("last_fill_at"),
    )
    filled_quantity = F.col("filled_quantity")
    order_quantity = F.col("quantity")
    fill_state = (
        F.when(filled_quantity == 0, "unfilled")
        .when(filled_quantity < order_quantity, "partial")
        .when(filled_quantity == order_quantity, "filled")
        .otherwise("overfilled")
    )
    return (
        orders.unionByName(increments_df, allowMissingColumns=True)
        .groupBy(*_ORDER_COLUMNS)
        .agg(
            F.zeroifnull(F.sum("fills")).alias("fills"),
            F.zeroifnull(F.sum("filled_quantity")).alias("filled_quantity"),
            F.max("last_fill_at").alias("last_fill_at"),
        )
        .withColumn("fill_state", fill_state)
    )
