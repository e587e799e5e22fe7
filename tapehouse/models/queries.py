"""Named queries over the models. Each takes a SparkSession and the input data directory.

Queries that write tables use a scratch warehouse and return the data read back from it.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse import defaults
from tapehouse.models import core, price_fact, price_marts, staging, trade_marts
from tapehouse.models.account_history import ACCOUNT_HISTORY, track_account_changes
from tapehouse.models.catalog import Catalog, models_in
from tapehouse.models.late_trades import merge_late_trades
from tapehouse.quality.profile import compute_control_totals
from tapehouse.sources.inputs import InputFolder
from tapehouse.sources.schemas import ACCOUNT_FEED, TRADE_FEED
from tapehouse.sources.table import Table
from tapehouse.sources.warehouse import Warehouse, open_raw_tables


def mart_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the account mart: each account's balance and trading activity to date.

    The traded amount is gross, so it measures activity rather than profit. Accounts with no trades
    are included with zero totals.
    """
    return _publish_and_read_mart(spark, data_dir, "mart_account_summary")


def mart_daily_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the daily trading mart, sorted by date and amount descending.

    The mart reports turnover per day and symbol. Trades with a null date or unknown symbol get
    their own rows, so the totals reconcile with the trade fact table.
    """
    return trade_marts.order_daily_trading(
        _publish_and_read_mart(spark, data_dir, "mart_daily_trading")
    )


def mart_stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the stock mart: each stock's latest bar and all-time metrics.

    Stocks without bars are included so that missing price history is visible.
    """
    return _publish_and_read_mart(spark, data_dir, "mart_stock_performance")


def mart_sector_performance(
    spark: SparkSession, data_dir: str, as_of: date = defaults.MART_AS_OF
) -> DataFrame:
    """Publish and return the sector mart: one row per sector and exchange, highest volume first.

    Prices, returns and volatility are computed per stock and then averaged, so stocks have equal
    weight regardless of history length. ``as_of`` determines the start of the trailing window.
    """
    mart = _publish_and_read_mart(spark, data_dir, "mart_sector_performance", as_of)
    return price_marts.order_sectors(mart)


def stock_level_stats(
    spark: SparkSession, data_dir: str, as_of: date = defaults.STOCK_STATS_AS_OF
) -> DataFrame:
    """Return each stock's volume, recent return and volatility before aggregation by sector.

    Use this to trace an unexpected sector metric to an individual stock.
    """
    raw_tables = open_raw_tables(spark, data_dir)
    prices = staging.stg_daily_prices(raw_tables.prices)
    return price_marts.join_stock_level(raw_tables.stocks, prices, as_of).select(
        "symbol",
        "sector",
        "exchange",
        "total_trading_days",
        "total_volume",
        F.col("avg_daily_return_pct").cast("double"),
        "volatility_pct",
        "recent_volume",
    )


def stock_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock dimension, with one row per symbol."""
    return core.dim_stocks(staging.stg_stocks(open_raw_tables(spark, data_dir).stocks))


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension, with one row per account."""
    return core.dim_accounts(
        staging.stg_accounts(open_raw_tables(spark, data_dir).accounts)
    )


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table: one row per order of any status, valued at its limit price."""
    return core.fct_orders(staging.stg_orders(open_raw_tables(spark, data_dir).orders))


def trade_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade fact table: one row per execution, with its booked amount."""
    return core.fct_trades(staging.stg_trades(open_raw_tables(spark, data_dir).trades))


def price_fact_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the price fact table from all raw bars and return it.

    Incremental runs never reprocess old dates, so a full refresh is how model changes are
    backfilled.
    """
    return _rebuild_price_fact(spark, data_dir).read()


def star_schema_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging and core models for SQL and return control totals for every column.

    Matching counts and sums between a staging model and its core model show that no data was
    lost.
    """
    model_names = models_in("staging") + models_in("core")
    Catalog(Warehouse.scratch(spark, data_dir)).publish(model_names)
    return compute_control_totals({name: spark.table(name) for name in model_names})


def merge_restated_prices(
    spark: SparkSession, data_dir: str, loaded_at: datetime = defaults.LOADED_AT
) -> DataFrame:
    """Return the price fact table after merging the vendor's latest archived version of each bar.

    Regular loads never update an existing bar, so corrections reach the marts through this merge.
    """
    fact_table = _rebuild_price_fact(spark, data_dir)
    price_fact.merge_restatements(
        fact_table, InputFolder(spark, data_dir).archived_bars, loaded_at
    )
    return fact_table.read()


def daily_trading_late_merge(
    spark: SparkSession, data_dir: str, loaded_at: datetime = defaults.LOADED_AT
) -> DataFrame:
    """Merge the trade feed into the daily trading mart and return the result.

    Trades can arrive months late. Only the affected days and symbols are recomputed, and the
    result matches a full rebuild.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    Catalog(warehouse).publish(["mart_daily_trading"])
    merge_late_trades(
        warehouse, InputFolder(spark, data_dir).read(TRADE_FEED), loaded_at
    )
    return warehouse.read(trade_marts.DAILY_TRADING)


def account_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each account, tracking feed changes to name, email, type or balance.

    The raw table ignores these updates, so use this history to find an account's later versions.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    inputs = InputFolder(spark, data_dir)
    track_account_changes(warehouse, inputs.read(ACCOUNT_FEED))
    return warehouse.read(ACCOUNT_HISTORY)


def _publish_and_read_mart(
    spark: SparkSession, data_dir: str, name: str, as_of: date | None = None
) -> DataFrame:
    catalog = Catalog.scratch(spark, data_dir, as_of)
    catalog.publish([name])
    return catalog[name]


def _rebuild_price_fact(spark: SparkSession, data_dir: str) -> Table:
    fact_table = Warehouse.scratch(spark).table(core.PRICE_FACT)
    staged_prices = staging.stg_daily_prices(open_raw_tables(spark, data_dir).prices)
    price_fact.load_price_fact(fact_table, staged_prices, full_refresh=True)
    return fact_table
