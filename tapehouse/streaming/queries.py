"""Named streaming queries. Each takes a Spark session and the input data directory.

Each query streams the input files into a temporary warehouse and returns the resulting table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapehouse.defaults import LOADED_AT
from tapehouse.models.trade_marts import DAILY_TRADING
from tapehouse.sources.inputs import InputFolder
from tapehouse.sources.schemas import (
    ORDER_FEED,
    PRICE_PAYLOADS,
    RAW_DAILY_PRICES,
    RAW_ORDERS,
    RAW_TRADES,
)
from tapehouse.sources.warehouse import Warehouse
from tapehouse.streaming import candles, fills, loads, marts, sessions


def stream_price_ingest(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Stream landed vendor responses into the price table and return the inserted bars.

    The checkpoint tracks processed files, so a scheduled run parses only new ones.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    inputs = InputFolder(spark, data_dir)
    loads.ingest_new_payloads(warehouse, inputs.stream(PRICE_PAYLOADS), loaded_at)
    return warehouse.table(RAW_DAILY_PRICES).read_appended()


def stream_order_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Stream the order feed into the order table and return the inserted orders.

    The first valid record for each order is kept, no matter how late a duplicate arrives.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    inputs = InputFolder(spark, data_dir)
    loads.load_new_lines(warehouse, RAW_ORDERS, inputs.stream(ORDER_FEED), loaded_at)
    return warehouse.table(RAW_ORDERS).read_appended()


def stream_daily_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily trading mart incrementally from the trade stream.

    Each micro-batch is merged into the stored totals for its trade dates, regardless of their age.
    """
    warehouse = Warehouse.scratch(spark)
    inputs = InputFolder(spark, data_dir)
    marts.maintain_daily_trading(warehouse, inputs.stream(RAW_TRADES), inputs.stocks)
    return warehouse.read(marts.LIVE_DAILY_TRADING).select(*DAILY_TRADING.columns)


def stream_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account mart incrementally from the trade stream.

    Running totals replace the nightly full scan of trades. Accounts with no trades are added last.
    """
    warehouse = Warehouse.scratch(spark)
    inputs = InputFolder(spark, data_dir)
    marts.maintain_account_summary(
        warehouse, inputs.stream(RAW_TRADES), inputs.accounts
    )
    return warehouse.read(marts.LIVE_ACCOUNT_SUMMARY).drop("batch_id")


def stream_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's latest bar and all-time high and low from the bar stream.

    A backfilled bar is included in the totals but never replaces a more recent bar.
    """
    warehouse = Warehouse.scratch(spark)
    inputs = InputFolder(spark, data_dir)
    marts.maintain_stock_snapshot(warehouse, inputs.stream(RAW_DAILY_PRICES))
    return warehouse.read(marts.LIVE_STOCK_SNAPSHOT).drop("batch_id")


def stream_trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute candles per symbol from the trade stream.

    The vendor provides only daily bars, so these are the warehouse's source of intraday prices.
    """
    warehouse = Warehouse.scratch(spark)
    inputs = InputFolder(spark, data_dir)
    candles.maintain_candles(warehouse, inputs.stream(RAW_TRADES))
    return warehouse.read(candles.CANDLES).select(*candles.CANDLE_COLUMNS)


def stream_order_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's filled quantity in its first hour from the order and trade streams.

    This measures how quickly orders execute. A trade may arrive before its order.
    """
    warehouse = Warehouse.scratch(spark)
    inputs = InputFolder(spark, data_dir)
    fills.maintain_order_fills(
        warehouse, inputs.stream(RAW_ORDERS), inputs.stream(RAW_TRADES)
    )
    return warehouse.read(fills.ORDER_FILLS).select(*fills.FILL_COLUMNS)


def stream_trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the order stream by account.

    An inactivity gap of over 30 minutes ends a session. A late order can merge two sessions.
    """
    warehouse = Warehouse.scratch(spark)
    inputs = InputFolder(spark, data_dir)
    sessions.maintain_sessions(warehouse, inputs.stream(RAW_ORDERS))
    return warehouse.read(sessions.SESSIONS).drop("batch_id")
