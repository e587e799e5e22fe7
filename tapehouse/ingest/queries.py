"""Named ingestion queries. Each takes a Spark session and a directory of input tables.

Loads write to a scratch warehouse seeded from the input raw tables, which are never modified.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.defaults import LOADED_AT
from tapehouse.ingest import feeds, trades
from tapehouse.session import run_concurrently
from tapehouse.sources.inputs import InputFolder
from tapehouse.sources.schemas import (
    ACCOUNT_FEED,
    BAR_KEY,
    BAR_VALUES,
    ORDER_FEED,
    RAW_ACCOUNTS,
    RAW_ORDERS,
    RAW_STOCKS,
)
from tapehouse.sources.scratch import materialize
from tapehouse.sources.warehouse import Warehouse, open_raw_tables


def reference_data_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Load the four feeds in dependency order and return the outcome of each line.

    The outcome is 'inserted', 'duplicate', 'orphan', 'missing_value' or 'bad_value', so the feed
    provider can be told exactly which lines to fix.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    inputs = InputFolder(spark, data_dir)
    return feeds.load_reference_data(warehouse, inputs.feeds, loaded_at)


def conform_order_feed(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Cast the order feed to the raw table's schema, one row per line, without loading it.

    Use this as a dry run for a new delivery: ``bad_columns`` lists the columns that failed
    conversion. Primary and foreign keys are not checked.
    """
    feed = InputFolder(spark, data_dir).read(ORDER_FEED)
    return feeds.conform(feed, RAW_ORDERS, loaded_at).drop("sent")


def insert_new_accounts(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Load the account feed and return the resulting account table.

    The first valid line for each new ID is inserted. Existing accounts are never updated, so the
    load is idempotent.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    inputs = InputFolder(spark, data_dir)
    feeds.load_feed(warehouse, RAW_ACCOUNTS, inputs.read(ACCOUNT_FEED), loaded_at)
    return warehouse.accounts


def derive_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive trades from filled and partially filled orders, for sources without executions.

    A partial fill is assumed to be half the order quantity, rounded up.
    """
    partial_quantity = F.ceil(F.col("quantity") / 2)
    return trades.derive_trades(InputFolder(spark, data_dir).orders, partial_quantity)


def _create_warehouse_without_prices(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(data_dir, [RAW_STOCKS.name])
    return warehouse


def _select_replayed_prices(warehouse: Warehouse) -> DataFrame:
    fetch_date = F.col("created_at").cast("date").alias("fetch_date")
    return warehouse.prices.select("id", *BAR_KEY, *BAR_VALUES, fetch_date)
