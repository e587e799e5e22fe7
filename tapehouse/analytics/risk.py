"""One-day value at risk (VaR) per account, by historical simulation."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.analytics.holdings import (
    HOLDING_KEY,
    join_by_symbol,
    get_position_changes,
)
from tapehouse.analytics.price_series import align_to_calendar, collect_series
from tapehouse.functions.money import percent_change
from tapehouse.operators.calendar import market_calendar
from tapehouse.sources.scratch import materialize

# Spark has no element-wise array sum, and exploding to a row per holding and day would be slow.
# Each row instead holds this many days, summed as separate columns so the aggregation uses codegen.
_DAYS_PER_BLOCK = 32


def compute_value_at_risk(
    trades: DataFrame, prices: DataFrame, tail_percent: int = 5
) -> DataFrame:
    """Compute tail losses by applying every past market day's returns to each account's holdings.

    ``value_at_risk`` is the smallest loss among the worst ``tail_percent`` of days, and
    ``expected_shortfall`` is the mean loss over those days.
    """
    calendar = market_calendar(prices)
    tail_days = max(1, math.ceil(len(calendar) * tail_percent / 100))
    holdings = (
        get_position_changes(trades)
        .groupBy(*HOLDING_KEY)
        .agg(F.sum("shares").alias("position"))
        .filter("position <> 0")
    )
    scenarios = materialize(_build_symbol_scenarios(prices, calendar))
    priced_holdings = join_by_symbol(holdings, scenarios, trades).filter(
        "close_price IS NOT NULL"
    )
    tail_loss = F.aggregate("worst", F.lit(0.0), lambda acc, loss: acc + loss)
    return (
        _compute_daily_losses(priced_holdings)
        .withColumn("worst", F.slice(F.sort_array("losses", asc=False), 1, tail_days))
        .select(
            "account_id",
            "holdings",
            F.array_min("worst").alias("value_at_risk"),
            (tail_loss / tail_days).alias("expected_shortfall"),
        )
    )


def _build_symbol_scenarios(prices: DataFrame, calendar: Sequence[date]) -> DataFrame:
    """Return each priced symbol's latest close and its daily returns, split into ``blocks``."""
    daily_return = F.when(
        F.col("open_price") > 0, percent_change("open_price", "close_price")
    )
    block_starts = F.sequence(
        F.lit(1), F.lit(max(len(calendar), 1)), F.lit(_DAYS_PER_BLOCK)
    )
    blocks = F.transform(
        block_starts, lambda start: F.slice("returns", start, _DAYS_PER_BLOCK)
    )
    return (
        prices.filter("close_price > 0")
        .withColumn("move", daily_return)
        .groupBy("symbol")
        .agg(
            F.max_by("close_price", "price_date").alias("close_price"),
            collect_series(F.col("move")).alias("series"),
        )
        .withColumn("returns", align_to_calendar(F.col("series"), calendar))
        .select("symbol", "close_price", blocks.alias("blocks"))
    )


def _compute_daily_losses(holdings: DataFrame) -> DataFrame:
    """Compute each account's ``losses``: one per market day, unordered, null-padded to full blocks.

    Losses are plain sums, so accounts with many holdings are partially aggregated before the
    shuffle, and only one loss per account and day is collected.
    """
    exposure = (F.col("position") * F.col("close_price")).cast("double")
    loss_per_point = F.col("loss_per_point")
    daily_losses = (
        F.sum(loss_per_point * F.get("returns", day)) for day in range(_DAYS_PER_BLOCK)
    )
    return (
        holdings.withColumn("loss_per_point", exposure / -100)
        .select(
            "account_id",
            loss_per_point,
            F.posexplode("blocks").alias("block_no", "returns"),
        )
        .groupBy("account_id", "block_no")
        .agg(F.count("*").alias("holdings"), F.array(*daily_losses).alias("losses"))
        .groupBy("account_id", "holdings")
        .agg(F.flatten(F.collect_list("losses")).alias("losses"))
    )
