"""Incremental updates to the daily trading mart."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.ingest import feeds
from tapehouse.models.trade_marts import (
    DAILY_TRADING,
    daily_totals,
    join_stock_attributes,
    mart_daily_trading,
)
from tapehouse.operators.keyed import join_null_safe
from tapehouse.sources.schemas import RAW_TRADES
from tapehouse.sources.scratch import materialize
from tapehouse.sources.table import Table
from tapehouse.sources.warehouse import Warehouse


def merge_late_trades(
    warehouse: Warehouse, trade_feed: DataFrame, loaded_at: datetime
) -> None:
    """Load new and late-arriving trades, and restate only the affected mart rows.

    Affected rows are recomputed rather than incremented, and the mart is merged before the trades
    are appended. A retry after a failure at any point therefore picks up the unfinished trades
    without double counting. Trades with an unknown order, account or stock are still included.
    """
    mart = warehouse.table(DAILY_TRADING)
    trades = warehouse.table(RAW_TRADES)
    stocks_df = warehouse.stocks
    if not mart.exists():
        mart.overwrite(mart_daily_trading(trades.read(), stocks_df))

    lines_df = feeds.validate_feed(trade_feed, RAW_TRADES, loaded_at, parents={})
    new_trades_df = materialize(
        feeds.select_new_rows(lines_df, RAW_TRADES, trades.read())
    )
    totals_df = daily_totals(
        _filter_to_affected_dates(trades, new_trades_df).unionByName(new_trades_df)
    )
    affected_keys_df = daily_totals(new_trades_df).select(*DAILY_TRADING.key)
    restated_df = join_null_safe(
        totals_df, affected_keys_df, DAILY_TRADING.key, "left_semi"
    )
    mart.merge(join_stock_attributes(restated_df, stocks_df))
    feeds.store(warehouse, RAW_TRADES, lines_df, new_trades_df)


def _filter_to_affected_dates(trades: Table, new_trades_df: DataFrame) -> DataFrame:
    """Return stored trades on the dates in ``new_trades_df``. Null dates match each other."""
    trade_date = F.col("traded_at").cast("date").alias("trade_date")
    # One row per date, so this is small enough to broadcast.
    dates_df = F.broadcast(new_trades_df.select(trade_date).distinct())
    stored_df = trades.read(near=new_trades_df).select("*", trade_date)
    return join_null_safe(stored_df, dates_df, ["trade_date"], "left_semi").drop(
        "trade_date"
    )
