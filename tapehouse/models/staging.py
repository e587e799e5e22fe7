"""Staging models: raw tables with derived columns added.

Nothing is filtered, trimmed or deduplicated here. Invalid rows are left to the data quality checks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.money import PRICE_CHANGE, percent_change
from tapehouse.sources.schemas import (
    BAR_KEY,
    BAR_VALUES,
    RAW_ACCOUNTS,
    RAW_STOCKS,
    RAW_TRADES,
)


def stg_stocks(raw_stocks: DataFrame) -> DataFrame:
    """Return one row per listed stock."""
    return raw_stocks.select(*RAW_STOCKS.columns)


def stg_accounts(raw_accounts: DataFrame) -> DataFrame:
    """Return one row per trading account."""
    return raw_accounts.select(*RAW_ACCOUNTS.columns)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Return one row per order of any status, with its amount at the limit price."""
    return raw_orders.select(
        "order_id",
        "account_id",
        "symbol",
        "order_type",
        "quantity",
        "price",
        (F.col("quantity") * F.col("price")).alias("order_amount"),
        "status",
        "created_at",
    )


def stg_trades(raw_trades: DataFrame) -> DataFrame:
    """Return one row per trade, keeping ``total_amount`` as booked."""
    return raw_trades.select(*RAW_TRADES.columns)


def stg_daily_prices(raw_daily_prices: DataFrame) -> DataFrame:
    """Return one row per bar, with its open-to-close (not close-to-close) price change."""
    return raw_daily_prices.select(
        F.col("id").alias("price_id"),
        *BAR_KEY,
        *BAR_VALUES,
        (F.col("close_price") - F.col("open_price"))
        .cast(PRICE_CHANGE)
        .alias("price_change"),
        percent_change("open_price", "close_price").alias("price_change_pct"),
        "created_at",
    )
