"""Intraday OHLCV candles from the trade stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tapehouse.functions.money import VALUE_TOTAL, rounded_ratio
from tapehouse.sources.schemas import BAR_PRICES
from tapehouse.sources.spec import TableSpec, by_day
from tapehouse.sources.warehouse import Warehouse
from tapehouse.streaming.runner import IncrementalAggregator, run_stream_into_table

CANDLE_DURATION = "5 minutes"

CANDLE_COLUMNS = {
    "symbol": "string",
    "window_start": "timestamp_ntz",
    **dict.fromkeys(BAR_PRICES, "decimal(10,2)"),
    "volume": "bigint",
    "total_trades": "bigint",
    "weighted_price": "decimal(12,4)",
}

_TRADE_STRUCT_TYPE = (
    "struct<traded_at: timestamp_ntz, trade_id: string, price: decimal(10,2)>"
)

# Each candle stores its first trade, last trade and exact traded value so late trades can be merged.
CANDLES = TableSpec(
    layer="live",
    name="trade_candles",
    columns={
        **CANDLE_COLUMNS,
        "first_trade": _TRADE_STRUCT_TYPE,
        "last_trade": _TRADE_STRUCT_TYPE,
        "traded_value": "decimal(31,2)",
        "batch_id": "bigint",
    },
    key=("symbol", "window_start"),
    partitioning=by_day("window_start"),
)


def candles(trades: DataFrame) -> DataFrame:
    """Build one candle per symbol and tumbling window, breaking timestamp ties by ``trade_id``."""
    quantity = F.col("quantity")
    price = F.col("price")
    trade_struct = F.struct("traded_at", "trade_id", "price")
    partial_candles = trades.filter(
        "symbol IS NOT NULL AND traded_at IS NOT NULL AND quantity > 0 AND price > 0"
    ).select(
        "symbol",
        F.window("traded_at", CANDLE_DURATION)["start"].alias("window_start"),
        trade_struct.alias("first_trade"),
        trade_struct.alias("last_trade"),
        price.alias("high_price"),
        price.alias("low_price"),
        quantity.alias("volume"),
        F.lit(1).alias("total_trades"),
        (quantity * price).alias("traded_value"),
    )
    return combine_candles(partial_candles)


def combine_candles(partial_candles: DataFrame) -> DataFrame:
    """Merge partial candles into one candle per symbol and window."""
    weighted_price = rounded_ratio(
        F.col("traded_value"), F.col("volume"), DecimalType(12, 4)
    )
    return (
        partial_candles.groupBy(*CANDLES.key)
        .agg(
            F.min("first_trade").alias("first_trade"),
            F.max("last_trade").alias("last_trade"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.sum("volume").alias("volume"),
            F.sum("total_trades").alias("total_trades"),
            F.sum("traded_value").cast(VALUE_TOTAL).alias("traded_value"),
        )
        .withColumns(
            {
                "open_price": F.col("first_trade.price"),
                "close_price": F.col("last_trade.price"),
                "weighted_price": weighted_price,
            }
        )
    )


def maintain_candles(warehouse: Warehouse, trades: DataFrame) -> None:
    """Incrementally update ``CANDLES`` to match ``candles`` over all trades streamed so far."""
    table = warehouse.table(CANDLES)
    run_stream_into_table(
        warehouse, table, trades, IncrementalAggregator(table, candles, combine_candles)
    )
