"""Streaming versions of the marts, built from the same aggregations as the batch marts.

Per-account and per-symbol state does not grow over time, so it is kept in Spark's state store.
Each micro-batch appends complete output rows for the keys it updated.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.models import trade_marts
from tapehouse.models.price_marts import stock_snapshot
from tapehouse.models.staging import stg_daily_prices
from tapehouse.models.trade_marts import ACCOUNT_SUMMARY, DAILY_TRADING
from tapehouse.sources.schemas import RAW_TRADES
from tapehouse.sources.scratch import create_summary_df
from tapehouse.sources.spec import SINGLE_PARTITION, TableSpec, by_day
from tapehouse.sources.warehouse import Warehouse
from tapehouse.streaming.runner import (
    IncrementalAggregator,
    run_stream_into_table,
    upsert_totals,
)

LIVE_ACCOUNT_SUMMARY = replace(
    ACCOUNT_SUMMARY,
    layer="live",
    name="account_summary",
    columns={**ACCOUNT_SUMMARY.columns, "batch_id": "bigint"},
    versioned_by="batch_id",
)

LIVE_DAILY_TRADING = replace(
    DAILY_TRADING,
    layer="live",
    name="daily_trading",
    columns={
        **DAILY_TRADING.columns,
        "price_sum": "decimal(25,2)",
        "priced_trades": "bigint",
        "batch_id": "bigint",
    },
    partitioning=by_day("trade_date"),
)

LIVE_STOCK_SNAPSHOT = TableSpec(
    layer="live",
    name="stock_snapshot",
    columns={
        "symbol": "string",
        "latest_price_date": "date",
        "latest_close_price": "decimal(10,2)",
        "latest_price_change": "decimal(12,2)",
        "latest_price_change_pct": "decimal(20,4)",
        "total_days": "bigint",
        "all_time_high": "decimal(10,2)",
        "all_time_low": "decimal(10,2)",
        "total_volume": "bigint",
        "batch_id": "bigint",
    },
    key=("symbol",),
    partitioning=SINGLE_PARTITION,
    versioned_by="batch_id",
)


def maintain_account_summary(
    warehouse: Warehouse, trades: DataFrame, accounts: DataFrame
) -> None:
    """Update ``LIVE_ACCOUNT_SUMMARY`` to match the account mart over all trades streamed so far."""
    table = warehouse.table(LIVE_ACCOUNT_SUMMARY)
    join_accounts = partial(trade_marts.join_account_activity, accounts, how="inner")
    upsert_totals(warehouse, table, trade_marts.account_totals(trades), join_accounts)

    accounts_without_trades = accounts.join(table.read(), "account_id", "left_anti")
    empty_trades = create_summary_df(warehouse.spark, [], RAW_TRADES.columns)
    table.append(
        trade_marts.mart_account_summary(
            accounts_without_trades, empty_trades
        ).withColumn("batch_id", F.lit(-1))
    )


def maintain_stock_snapshot(warehouse: Warehouse, bars: DataFrame) -> None:
    """Update ``LIVE_STOCK_SNAPSHOT`` with each symbol's latest bar and all-time statistics."""
    upsert_totals(
        warehouse,
        warehouse.table(LIVE_STOCK_SNAPSHOT),
        stock_snapshot(stg_daily_prices(bars)),
        lambda df: df.withColumnRenamed("total_trading_days", "total_days"),
    )


def maintain_daily_trading(
    warehouse: Warehouse, trades: DataFrame, stocks: DataFrame
) -> None:
    """Update ``LIVE_DAILY_TRADING`` to match the daily mart over all trades streamed so far."""
    table = warehouse.table(LIVE_DAILY_TRADING)

    def combine_totals(totals_df: DataFrame) -> DataFrame:
        key_cols = DAILY_TRADING.key
        sum_exprs = (
            F.sum(name).alias(name)
            for name in totals_df.columns
            if name not in key_cols
        )
        return trade_marts.join_stock_attributes(
            totals_df.groupBy(*key_cols).agg(*sum_exprs), stocks
        )

    run_stream_into_table(
        warehouse,
        table,
        trades,
        IncrementalAggregator(table, trade_marts.daily_totals, combine_totals),
    )
