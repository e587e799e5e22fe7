"""Derive trades from orders, for sources that report only the final order status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order and trade ID prefixes. A derived trade ID reuses the order ID's numeric suffix.
ORDER_PREFIX = "ORD"
TRADE_PREFIX = "TRD"


def derive_trades(orders: DataFrame, partial_quantity: Column) -> DataFrame:
    """Return one trade per filled or partially filled order, at the order's price and timestamp.

    Partial fills use ``partial_quantity``. No validation is performed.
    """
    fill_quantity = F.when(F.col("status") == "filled", F.col("quantity")).otherwise(
        partial_quantity
    )
    return (
        orders.filter("status IN ('filled', 'partial')")
        .withColumn("quantity", fill_quantity.cast("int"))
        .select(
            F.regexp_replace("order_id", f"^{ORDER_PREFIX}", TRADE_PREFIX).alias(
                "trade_id"
            ),
            "order_id",
            "account_id",
            "symbol",
            F.col("order_type").alias("trade_type"),
            "quantity",
            "price",
            (F.col("quantity") * F.col("price")).alias("total_amount"),
            F.col("created_at").alias("traded_at"),
        )
    )
