"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapehouse.functions.times import month_start
from tapehouse.models.price_marts import RECENT_DAYS
from tapehouse.operators.skew import skew_join

_QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def estimate_active_accounts(
    trades: DataFrame, stocks: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate daily, trailing-window and cumulative distinct accounts per sector and day.

    Builds one HyperLogLog sketch of ``2 ** precision`` registers per day and unions them for
    longer periods. The standard error at the default precision is 0.8%.
    """
    valid_trades = trades.filter("account_id IS NOT NULL AND traded_at IS NOT NULL")
    sectors = stocks.select("symbol", "sector")
    daily_sketches = (
        skew_join(valid_trades, sectors, ["symbol"], "left", spread_by="trade_id")
        .groupBy("sector", F.col("traded_at").cast("date").alias("trade_date"))
        .agg(
            F.count("*").alias("total_trades"),
            # Hash the ID first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("account_id"), precision).alias("sketch"),
        )
    )
    sector_window = Window.partitionBy("sector").orderBy(F.unix_date("trade_date"))
    period_sketches = {
        "daily_accounts": F.col("sketch"),
        "recent_accounts": F.hll_union_agg("sketch").over(
            sector_window.rangeBetween(-RECENT_DAYS, 0)
        ),
        "accounts_to_date": F.hll_union_agg("sketch").over(sector_window),
    }
    estimates = {
        name: F.hll_sketch_estimate(sketch) for name, sketch in period_sketches.items()
    }
    return daily_sketches.withColumns(estimates).drop("sketch")


def estimate_amount_quantiles(
    trades: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive trade amounts per symbol, with the exact maximum.

    Each estimate is an observed amount whose relative rank error is at most ``rank_error``.
    """
    probabilities = list(_QUANTILES.values())
    accuracy = math.ceil(1 / rank_error)
    estimates = F.percentile_approx("total_amount", probabilities, accuracy)
    return (
        trades.filter("symbol IS NOT NULL AND total_amount > 0")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("total_trades"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
            F.max("total_amount").alias("max_amount"),
        )
    )


def find_heavy_hitter_accounts(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find accounts with at least ``min_share`` of a month's orders using a frequent-items sketch.

    The sketch is sized to keep its error below ``min_share / 8``. Filtering at 75% of ``min_share``
    therefore misses no heavy hitter and includes no account below ``min_share / 2``.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(30 / min_share))
    top_accounts = F.call_function(
        "approx_top_k", "account_id", top_k, max_items_tracked
    )
    return (
        orders.filter("account_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(month_start("created_at").alias("order_month"))
        .agg(top_accounts.alias("leaders"), F.count("*").alias("month_orders"))
        .select("*", F.inline("leaders").alias("account_id", "estimated_orders"))
        .filter(F.col("estimated_orders") >= 0.75 * min_share * F.col("month_orders"))
        .select("order_month", "account_id", "estimated_orders", "month_orders")
    )
